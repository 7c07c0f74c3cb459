"""Size estimates from query plans and related session thresholds. None of these trigger a Spark job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def bytes_per_scan_task(spark: SparkSession) -> range:
    """Return the range of bytes per file scan task, from the file open cost to the maximum partition size."""
    return range(
        spark._jconf.filesOpenCostInBytes(), spark._jconf.filesMaxPartitionBytes()
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size in bytes of the inputs to ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def fits_single_task(df: DataFrame) -> bool:
    """Return whether the input to ``df`` is small enough for one task, so distributing it has no benefit."""
    return input_bytes(df) <= broadcast_limit(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return _plan_size_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= broadcast_limit(df.sparkSession)
