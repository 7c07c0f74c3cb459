"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from claimlake.runtime import files
from claimlake.runtime.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return files.create_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"claimlake_{label}"
    )


def materialize(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    This truncates lineage, enables column pruning for each consumer, and gives the planner actual
    size statistics for broadcast decisions. If ``by`` is set, the output is partitioned by that
    column so that filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    # Dictionary encoding accounts for a quarter of the write time for ids, and would mask the in-memory size.
    rows.write.option("parquet.enable.dictionary", False).parquet(path, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each query's shuffle files as soon as the query ends.

    Use it for multi-step jobs that materialize each result: peak local disk usage is then that of
    the largest step rather than the sum of all steps.
    """
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
