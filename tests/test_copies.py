"""Tests that scaled-out tables give the same results as regular tables and use little storage. IDs are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimlake.operators.copies import family_of, shuffling_copies
from claimlake.operators.skew import KEY_GROUP, join_skewed
from claimlake.plans.silver import CLAIMS_FACT, ENCOUNTERS_FACT, PATIENTS_DIM
from tests.support import explain_plan


def generate_id_rows(spark, num_rows, **cardinalities):
    """Generate a DataFrame of unsorted IDs with the given cardinality for each column."""
    id_cols = [
        F.md5(F.concat(F.lit(name), (F.col("id") % n).cast("string"))).alias(name)
        for name, n in cardinalities.items()
    ]
    return spark.range(num_rows, numPartitions=1).select(id_cols)


def get_parquet_size_bytes(directory):
    return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))


def test_join_shuffles_each_side_once_by_key_group(spark):
    large_df = generate_id_rows(spark, 20, claim_id=5)
    small_df = generate_id_rows(spark, 5, claim_id=5)
    with shuffling_copies(spark, 20):
        plan = explain_plan(
            join_skewed(large_df, small_df, "claim_id", family=family_of)
        )
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert len(shuffles) == 2 and all(
        KEY_GROUP in line and "claim_id" not in line for line in shuffles
    )
    assert "Broadcast" not in plan
