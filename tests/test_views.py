from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlake.sources.parquet import ParquetWarehouse
from claimlake.streaming.jobs import LiveTables
from claimlake.views import register_views
from tests.support import row_multiset


@pytest.fixture
def filled(spark, warehouse):
    warehouse.table("silver", "_parts").replace(
        spark.range(4), part_by=F.format_string("a,{%d}", F.col("id") % 2)
    )
    warehouse.table("quarantine", "_parts").replace(spark.range(9, 10))
    warehouse.table("gold", "no_rows").create_empty(spark.range(1).schema)
    warehouse.table("gold", "rejected").draft(spark.range(1))
    for batch_id, total in enumerate([5.0, 7.0]):
        batch_df = spark.createDataFrame(
            [("c1", total)], "claim_id string, total double"
        )
        LiveTables(warehouse).claim_totals.write_batch(batch_df, batch_id)
    return warehouse


def test_views_expose_published_tables_and_current_rows_of_live_tables(spark, filled):
    assert {
        name: row_multiset(spark.table(name)) for name in register_views(filled)
    } == {
        "_parts": row_multiset(spark.range(4)),
        "quarantine__parts": Counter([(9,)]),
        "no_rows": Counter(),
        "live_claim_totals": Counter([("c1", 7.0)]),
    }


def test_registered_views_reflect_versions_published_by_other_jobs(spark, filled):
    assert filled.register_views() == [
        "silver._parts",
        "gold.no_rows",
        "quarantine._parts",
    ]
    reader = spark.newSession()
    other_warehouse = ParquetWarehouse(spark, filled.root)
    assert (
        reader.table("gold.no_rows").dtypes,
        reader.table("gold.no_rows").count(),
    ) == ([("id", "bigint")], 0)
    draft = other_warehouse.table("silver", "_parts").draft(
        spark.range(7, 8).withColumn("more", F.lit("x"))
    )
    assert row_multiset(reader.table("silver._parts")) == row_multiset(spark.range(4))
    other_warehouse.table("silver", "_parts").publish(draft)
    other_warehouse.table("gold", "rejected").replace(spark.range(1))
    assert row_multiset(reader.table("silver._parts")) == Counter([(7, "x")])
    assert row_multiset(reader.table("gold.rejected")) == Counter([(0,)])
