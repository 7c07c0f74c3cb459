"""Latest-row, top-N and exact quantile operators for grouped data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.running import (
    RunningWindow,
    add_running_aggregates,
    running_sum,
)
from claimlake.operators.skew import find_hot_keys, join_dimension
from claimlake.runtime.scratch import materialize


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's maximum row (nulls sort first), plus any extra aggregates.

    Uses an aggregation rather than a ranking window, so each task reduces a key to one row
    before the shuffle and streaming DataFrames are supported.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *extra_aggs
    )
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``position``.

    Spark applies the per-key limit before the shuffle, so hot keys add no extra cost.
    """
    ranked = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(F.col("position") <= n)


def exact_quantiles(
    df: DataFrame, key: str, value_column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles per key using the nearest-rank method.

    Also returns ``row_count`` and ``value_count``; the latter excludes nulls, as the quantiles do.
    Spark's exact percentile holds all of a group's values in one task's memory, so this instead
    counts each distinct value and takes a cumulative sum of the counts in value order.
    """
    counts = materialize(
        df.groupBy(key, value_column).agg(
            F.count("*").alias("_rows"), F.count(value_column).alias("_values")
        )
    )
    group_sizes = counts.groupBy(key).agg(F.sum("_values").alias("_size"))
    running_window = RunningWindow(
        F.struct(value_column), {"_reached": running_sum(F.col("_values"))}
    )
    cumulative_counts = add_running_aggregates(
        join_dimension(counts, group_sizes, key, "inner"),
        key,
        running_window,
        hot=find_hot_keys(counts, key),
    )
    quantiles = [
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_size") * percentile,
                F.col(value_column),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_counts.groupBy(key).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_values").alias("value_count"),
        *quantiles
    )
