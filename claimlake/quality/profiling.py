"""Data profiling for source tables. ``normalized_df`` inputs have string columns with missing values as null."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cells import is_number, nullify_missing, quoted, to_time
from claimlake.operators.frames import union_all
from claimlake.runtime.session import run_concurrently
from claimlake.sources.catalog import SOURCES, Source


def report_per_source(
    spark: SparkSession,
    build_report: Callable[[Source], DataFrame],
    sources: Iterable[Source] = SOURCES,
) -> DataFrame:
    """Run a report on each source table and union the results, with ``table_name`` as the first column."""

    def build_source_report(source: Source) -> DataFrame:
        return build_report(source).select(F.lit(source.name).alias("table_name"), "*")

    return union_all(run_concurrently(spark, build_source_report, sources))


def _cells(df: DataFrame) -> list[Column]:
    return [F.col(quoted(name)) for name in df.columns]


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).cast("bigint").alias("column_count"),
    )


def column_statistics(normalized_df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, and minimum and maximum value length.

    The table is scanned once. Values are pre-aggregated before the shuffle, so low-cardinality
    columns add very little cost.
    """
    value_counts_df = (
        normalized_df.unpivot([], _cells(normalized_df), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a placeholder row per column so that an empty table still reports all its columns.
    placeholders_df = normalized_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(normalized_df.columns)).alias("column_name"),
        F.lit(None).alias("value"),
        F.lit(0).alias("count"),
    )
    return (
        value_counts_df.unionByName(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias(
                "missing_count"
            ),
            F.count("value").alias("distinct_count"),
            F.min(F.length("value")).cast("bigint").alias("min_length"),
            F.max(F.length("value")).cast("bigint").alias("max_length"),
        )
    )


def preview_head_tail(raw_df: DataFrame, key: str, count: int = 2) -> DataFrame:
    """Return the first and last ``count`` rows of a raw table by key, each as a pipe-delimited string.

    The lowest and highest keys are found by reading only the key column. Filtering on them then
    lets the scan use column statistics to skip nearly all of the table.
    """
    keys_df = nullify_missing(raw_df.select(key)).dropna()
    boundary_keys = (
        keys_df.orderBy(key)
        .limit(count)
        .union(keys_df.orderBy(F.desc(key)).limit(count))
        .collect()
    )
    normalized_df = nullify_missing(
        raw_df.filter(F.col(key).isin([value for (value,) in boundary_keys]))
    )
    lines_df = normalized_df.select(
        F.col(key).alias("row_id"),
        F.array_join(F.array(*_cells(normalized_df)), "|", "").alias("row_text"),
    )

    def build_preview(side: str, ascending: bool) -> DataFrame:
        top_n_df = lines_df.orderBy("row_id", "row_text", ascending=ascending).limit(
            count
        )
        sorted_df = top_n_df.agg(
            F.sort_array(F.collect_list(F.struct("*")), ascending).alias("lines")
        )
        indexed_df = sorted_df.select(F.posexplode("lines").alias("index", "line"))
        return indexed_df.select(
            F.lit(side).alias("side"), (F.col("index") + 1).alias("position"), "line.*"
        )

    return union_all([build_preview("head", True), build_preview("tail", False)])


def count_conversion_losses(normalized_df: DataFrame, source: Source) -> DataFrame:
    """Count the values in each timestamp and amount column that cleaning would silently coerce to null or 0."""
    parse_checks = {name: to_time(F.col(name)).isNotNull() for name in source.times}
    parse_checks |= {name: is_number(F.col(name)) for name in source.amounts}
    checked_df = normalized_df.withColumns(
        {
            f"_failed_{name}": F.when(~is_valid, F.col(name))
            for name, is_valid in parse_checks.items()
        }
    )

    def build_conversion_stats(name: str) -> Column:
        failed_value = F.col(f"_failed_{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit("timestamp" if name in source.times else "double").alias(
                "target_type"
            ),
            (F.count("*") - F.count(name)).alias("missing_count"),
            (F.count(name) - F.count(failed_value)).alias("converted_count"),
            F.count(failed_value).alias("failed_count"),
            F.min(failed_value).alias("least_failed_value"),
        )

    return checked_df.agg(
        F.array(*map(build_conversion_stats, parse_checks)).alias("columns")
    ).select(F.inline("columns"))
