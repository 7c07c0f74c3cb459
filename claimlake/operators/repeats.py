"""Detect rare duplicate keys without shuffling every key value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.runtime.scratch import materialize
from claimlake.runtime.sizes import fits_broadcast, fits_single_task


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows with a non-null key into possible duplicates and rows whose key is known to be unique.

    Only the 8-byte key hashes are shuffled, a quarter of the size of an ID. The duplicate hashes
    then split a second scan. If they are too large to broadcast, every row is a candidate.
    """
    non_null_df = df.dropna(subset=key)
    if fits_single_task(df):
        return non_null_df, non_null_df.limit(0)
    hash_counts = non_null_df.groupBy(F.xxhash64(key).alias("_hash")).count()
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select("_hash"))
    if not fits_broadcast(duplicate_hashes):
        return non_null_df, non_null_df.limit(0)
    hash_matches = F.xxhash64(key) == F.col("_hash")
    return non_null_df.join(
        F.broadcast(duplicate_hashes), hash_matches, "left_semi"
    ), non_null_df.join(F.broadcast(duplicate_hashes), hash_matches, "left_anti")


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key. May include false positives; group by key to confirm."""
    return split_duplicate_candidates(df, key)[0]


def prepare_distinct_count(
    df: DataFrame, key: str, stored: bool
) -> tuple[DataFrame, Column]:
    """Return the DataFrame to group and the aggregate expression that counts distinct keys per group.

    Materialized (``stored``) input is cheap to check for duplicates first. If there are none,
    counting non-null keys is enough, and the key values are never shuffled.
    """
    if (
        not stored
        or fits_single_task(df)
        or not find_duplicate_candidates(df.select(key), key).isEmpty()
    ):
        return df, F.count_distinct(key)
    return df.withColumn(key, F.col(key).isNotNull()), F.count_if(key)
