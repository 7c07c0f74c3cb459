"""Test that marts built on materialized tables return the same rows with fewer shuffles."""

import pytest
from pyspark.sql import functions as F

from claimlake.operators.intervals import Intervals, Points, sum_within_intervals
from claimlake.operators.repeats import prepare_distinct_count
from claimlake.runtime.scratch import materialize
from claimlake.runtime.session import temporary_settings
from tests.support import explain_plan, collect_rows


@pytest.mark.parametrize(
    ("ids", "shuffles_ids"), [(3_000, False), (2_990, True)], ids=["unique", "repeated"]
)
def test_distinct_count_shuffles_ids_only_when_duplicates_exist(
    spark, ids, shuffles_ids
):
    id_expr = f"if(id < 3000, md5(string(id % {ids})), NULL) AS id"
    claims_df = materialize(spark.range(3_002).selectExpr("id % 2 AS payer", id_expr))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        prepared_df, count_expr = prepare_distinct_count(claims_df, "id", stored=True)
    counts_df = prepared_df.groupBy("payer").agg(count_expr.alias("claims"))
    assert dict(collect_rows(counts_df)) == {0: ids // 2, 1: ids // 2}
    assert ("count(distinct" in explain_plan(counts_df)) == shuffles_ids


def test_sum_within_materialized_intervals_uses_one_shuffle(spark):
    bounds = [("a", 1, 5), ("a", 1, 5), ("a", 5, 1), ("a", 2, None), ("b", 1, 9)]
    intervals_df = spark.createDataFrame(bounds, ["key", "a", "z"])
    points_df = spark.createDataFrame(
        [("a", 0, 1), ("a", 1, 2), ("a", 5, 4), ("a", 6, 8)], ["key", "at", "amount"]
    )
    totals_df = sum_within_intervals(
        Intervals(
            materialize(intervals_df),
            F.timestamp_seconds("a"),
            F.timestamp_seconds("z"),
        ),
        Points(materialize(points_df), F.timestamp_seconds("at")),
        "key",
        {"total": F.col("amount")},
        stored=True,
    )
    assert explain_plan(totals_df).count("hashpartitioning") == 1
    expected = [
        ("a", 1, 5, 6),
        ("a", 1, 5, 6),
        ("a", 2, None, 0),
        ("a", 5, 1, 0),
        ("b", 1, 9, 0),
    ]
    assert sorted(collect_rows(totals_df)) == expected
