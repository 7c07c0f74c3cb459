from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimlake.runtime import scratch
from claimlake.sources.warehouse import TableExistsError, TableNotFoundError
from tests.support import row_multiset, collect_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "_numbers")


def ids(df):
    return sorted(id for (id,) in collect_rows(df, "id"))


def test_draft_is_not_visible_until_published(spark, table):
    draft = table.draft(spark.range(3))
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()
    table.publish(draft)
    assert ids(table.read()) == [0, 1, 2]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).filter("assert_true(id < 99, 'disk full') IS NULL")
        )
    assert ids(table.read()) == [0, 1]
    assert len(table.unused_folders()) == 1


def test_create_raises_if_table_exists(spark, table):
    table.create(spark.range(1))
    for create in (
        lambda: table.create(spark.range(5)),
        lambda: table.create_empty(spark.range(1).schema),
    ):
        with pytest.raises(TableExistsError):
            create()
    assert ids(table.read()) == [0]


def test_append_to_empty_table_matches_columns_by_name(spark, table):
    table.create_empty(
        spark.createDataFrame([], "id bigint, name string, note string").schema
    )
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("note", "string"),
    ]
    assert table.read().isEmpty()
    table.append(spark.createDataFrame([("a", 1)], "name string, id int"))
    table.append(spark.range(2, 3))
    assert row_multiset(table.read()) == Counter([(1, "a", None), (2, None, None)])
    with pytest.raises(ValueError, match="full_name"):
        table.append(spark.range(1).withColumn("full_name", F.lit("x")))


def test_resolves_latest_version_after_each_publish(spark, table):
    draft = table.draft(spark.range(1))
    for expected_version in range(1, 20):
        table.publish(draft)
        assert table.version().number == expected_version


def test_amend_replaces_and_removes_only_specified_partitions(spark, table):
    partition_key = F.concat(F.lit("part "), F.col("id") % 3)
    table.replace(spark.range(6), part_by=partition_key)
    base_version = table.version()
    table.amend(
        base_version,
        table.draft(spark.range(9, 10), part_by=partition_key),
        replacing=["part 0", "part 1"],
    )
    assert ids(table.read()) == [2, 5, 9]
    assert table.read().columns == ["id"]
    assert (
        table.read(["part 2"]).inputFiles()
        == table.read(["part 2"], base_version).inputFiles()
    )


def test_unused_folders_lists_exactly_the_unreferenced_folders(spark, warehouse, table):
    partition_key = (F.col("id") % 2).cast("string")
    for target in (table, table.companion("seen")):
        target.replace(spark.range(1))
        target.replace(spark.range(2), part_by=partition_key)
        target.amend(
            target.version(),
            target.draft(spark.range(2, 3), part_by=partition_key),
            replacing=["0"],
        )
    warehouse.table("gold", "rejected").draft(spark.range(1))

    def get_parent_folders(files):
        return {str(Path(str(file).removeprefix("file://")).parent) for file in files}

    in_use = get_parent_folders(
        table.read().inputFiles() + table.companion("seen").read().inputFiles()
    )
    assert sorted(warehouse.unused_folders()) == sorted(
        get_parent_folders(Path(warehouse.root).rglob("*.parquet")) - in_use
    )
    assert len(warehouse.unused_folders()) == 5


def test_amend_rejects_stale_version(spark, table):
    table.replace(spark.range(1))
    stale_version = table.version()
    table.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.amend(stale_version, table.draft(spark.range(2, 3)))
    assert ids(table.read()) == [0, 1]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(cluster_session)
