"""Duplicate key checks, referential integrity checks and snapshot diffs.

Rows are aggregated by key before any join, so a heavily skewed key contributes only one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.repeats import find_duplicate_candidates


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once. A ``version_count`` of 1 means the rows are exact duplicates."""
    # Group by a row hash to avoid shuffling long free-text columns.
    row_hash = F.unhex(F.sha2(F.to_json(F.array(*df.columns)), 256))
    versions_df = (
        find_duplicate_candidates(df, key)
        .groupBy(F.col(key).alias("key_value"), row_hash)
        .count()
    )
    key_counts_df = versions_df.groupBy("key_value").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )
    return key_counts_df.filter("row_count > 1")


def count_foreign_key_violations(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return a single row counting the child rows with a null foreign key and those with no matching parent."""
    child_counts_df = child_df.groupBy(F.col(foreign_key).alias("key")).count()
    parent_keys_df = (
        parent_df.select(F.col(parent_key).alias("key"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    is_orphan = F.col("key").isNotNull() & F.col("known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return child_counts_df.join(parent_keys_df, "key", "left").agg(
        count_rows_where(F.lit(True)).alias("child_rows"),
        count_rows_where(F.col("key").isNull()).alias("missing_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between two full snapshots with string columns.

    Keys may be duplicated, so each column is compared by its set of values per key.
    """
    tagged_df = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    value_columns = [name for name in old_df.columns if name != key]
    values_df = (
        tagged_df.dropna(subset=key)
        .unpivot([key, "_is_new"], value_columns, "_column", "_value")
        .groupBy(key, "_column", "_value")
        .agg(
            F.bool_or(~F.col("_is_new")).alias("was"), F.bool_or("_is_new").alias("is")
        )
    )
    changed_columns = F.sort_array(
        F.collect_set(F.when(F.col("was") != F.col("is"), F.col("_column")))
    )
    diff_df = values_df.groupBy(key).agg(
        F.bool_or("was").alias("was"),
        F.bool_or("is").alias("is"),
        changed_columns.alias("columns"),
    )
    return diff_df.filter(F.size("columns") > 0).select(
        key,
        F.when(~F.col("was"), "added")
        .when(~F.col("is"), "removed")
        .otherwise("changed")
        .alias("change"),
        F.when(F.col("was") & F.col("is"), F.array_join("columns", ",")).alias(
            "changed_columns"
        ),
    )
