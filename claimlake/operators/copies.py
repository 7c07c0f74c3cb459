"""Shuffle helpers for replicated tables that keep the copies of a row colocated.

Copies of a row differ by only a few digits, so they compress to a few bytes each when stored together.
Partitioning by the full key scatters them, and each then takes its full size on disk. These helpers
partition by *key group* instead: a range of copies of one original key. Equal keys always share a key
group, whatever their format, so this only affects where rows are processed, never the result.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.text import extract_copy_number, strip_key_prefix
from claimlake.operators.skew import KEY_GROUP, find_hot_keys
from claimlake.runtime.scratch import shuffle_cleanup
from claimlake.runtime.session import temporary_settings
from claimlake.runtime.sizes import shuffle_partitions

# Tables above this row count are shuffled in multiple passes. Each pass rescans the table, so passes are capped.
PASS_ROWS_SETTING = "spark.claimlake.passRows"
DEFAULT_PASS_ROWS = 50_000_000
_MAX_PASSES = 4

_COPIES_PER_FAMILY = 400
_ROWS_PER_PARTITION = 1_000_000


def family_of(key: Column) -> Column:
    """Return the key group, a hash shared by consecutive copies of a key."""
    return F.xxhash64(
        strip_key_prefix(key), F.ceil(extract_copy_number(key) / _COPIES_PER_FAMILY)
    )


def with_family(df: DataFrame, key: str) -> DataFrame:
    """Add each row's key group as the ``KEY_GROUP`` column."""
    return df.withColumn(KEY_GROUP, family_of(F.col(key)))


def get_max_copy_number(df: DataFrame, key: str) -> int:
    """Return the highest copy number among the keys, or 0 if no key has one."""
    return df.agg(F.max(extract_copy_number(F.col(key)))).first()[0] or 0


def filter_up_to_copy(df: DataFrame, key: str, max_copy_number: int) -> DataFrame:
    """Keep the rows that could join to a table whose highest copy number is ``max_copy_number``."""
    return df.filter(
        F.coalesce(extract_copy_number(F.col(key)) <= max_copy_number, F.lit(True))
    )


def split_into_passes(df: DataFrame, key: str, num_passes: int) -> list[DataFrame]:
    """Split rows by key group into one DataFrame per pass, consistently across tables that share the key."""
    if num_passes == 1:
        return [df]
    return [
        df.filter(F.pmod(family_of(F.col(key)), F.lit(num_passes)) == i)
        for i in range(num_passes)
    ]


def deduplicate_copies(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a replicated table. Hot key groups are reduced map-side, then spread across partitions."""
    keyed_df = with_family(df, key)
    is_hot = find_hot_keys(keyed_df, KEY_GROUP).matches()
    colocated_df = keyed_df.filter(~is_hot).repartition(
        shuffle_partitions(df.sparkSession), KEY_GROUP
    )
    return (
        colocated_df.distinct()
        .union(keyed_df.filter(is_hot).distinct())
        .drop(KEY_GROUP)
    )


@contextmanager
def shuffling_copies(spark: SparkSession, row_count: int) -> Iterator[int]:
    """Configure the session to shuffle ``row_count`` rows by key group, and yield the number of passes to use.

    Partitions are sized by row count, because compressed size is a poor estimate of the memory a sort needs.
    """
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(row_count / _ROWS_PER_PARTITION)
    )
    num_passes = math.ceil(
        row_count / int(spark.conf.get(PASS_ROWS_SETTING, str(DEFAULT_PASS_ROWS)))
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Prevent joins from reshuffling the rows by the full join key.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        # Avoid sorting and spilling all of a task's rows just to write to a few partition directories.
        "spark.sql.maxConcurrentOutputFileWriters": "8",
    }
    with temporary_settings(spark, settings), shuffle_cleanup(spark):
        yield min(max(num_passes, 1), _MAX_PASSES)
