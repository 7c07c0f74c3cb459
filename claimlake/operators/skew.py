"""Hot key detection and salted joins for skewed data.

A walk-in account or a default payer can make up a third of a table. Adaptive query execution
splits such a key only when both sides of a join come directly from a shuffle, which is not the
case when one side is an aggregate. This module samples the data to choose which keys to salt.
Sampling affects only partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cells import quoted
from claimlake.runtime.session import run_concurrently
from claimlake.runtime.sizes import fits_broadcast, fits_single_task, shuffle_partitions

# A key is hot if it would fill half a shuffle partition by itself, and has at least this many rows.
HOT_KEY_SETTING = "spark.claimlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000

# Only the most frequent keys are salted. Any remaining key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

SALT = "_salt"
KEY_GROUP = "_family"

# Returns the same value for keys whose rows should be co-located in a shuffle.
KeyGroupFn = Callable[[Column], Column]

_SAMPLED_ROWS_PER_HOT_KEY = 50
_MAX_SALTS = 4_096


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key, sized to reach every shuffle partition."""
    return min(4 * shuffle_partitions(spark), _MAX_SALTS)


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that is stable across task retries and spreads identical rows from different partitions."""
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    return F.pmod(row_hash, F.lit(salt_count(df.sparkSession))).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, stored as hashes to keep IDs out of query plans."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    estimated_rows: int = 0
    salt: str = SALT

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        if not self:
            return F.lit(False)
        # Passing one SQL string to Spark is much faster than passing a thousand literals.
        return F.expr(
            f"xxhash64({', '.join(map(quoted, self.columns))}) IN ({', '.join(map(str, self.hashes))})"
        )

    @property
    def join_columns(self) -> list[str]:
        """The join keys between the salted and replicated sides."""
        return [*self.columns, self.salt] if self else list(self.columns)

    def scatter(self, df: DataFrame) -> DataFrame:
        """If any key is hot, add a salt column that distributes hot-key rows and is 0 for all other rows."""
        return (
            df.withColumn(
                self.salt, F.when(self.matches(), deterministic_salt(df)).otherwise(0)
            )
            if self
            else df
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value so they match every row on the salted side."""
        if not self:
            return df
        max_salt = F.when(self.matches(), salt_count(df.sparkSession) - 1).otherwise(0)
        return df.withColumn(self.salt, F.explode(F.sequence(F.lit(0), max_salt)))


def find_hot_keys(df: DataFrame, *columns: str) -> HotKeys:
    """Estimate which values of the key columns are hot, with one pass over those columns."""
    if fits_single_task(df):
        return HotKeys(columns)
    return find_frequent_keys(
        df, *columns, least_share=0.5 / shuffle_partitions(df.sparkSession)
    )


def find_frequent_keys(df: DataFrame, *columns: str, least_share: float = 0) -> HotKeys:
    """Estimate which keys reach the hot key threshold, regardless of table size. Use for superlinear operations."""
    min_rows = _get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sampled = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*columns).alias("hash"))
    )
    counts = (
        sampled.rollup("hash").count().filter(F.col("count") >= min_rows * fraction)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    min_count = top_counts.pop(None, 0) * least_share
    hot_counts = {
        key_hash: count for key_hash, count in top_counts.items() if count >= min_count
    }
    return HotKeys(columns, tuple(hot_counts), int(sum(hot_counts.values()) / fraction))


def hot_keys_from_counts(counts: DataFrame, key: str, count_column: str) -> HotKeys:
    """Find hot keys from precomputed per-key row counts, avoiding another scan of the table."""
    frequent_keys = counts.filter(
        F.col(count_column) >= _get_hot_key_threshold(counts.sparkSession)
    ).select(F.xxhash64(key), count_column)
    top_counts = dict(
        frequent_keys.distinct().orderBy(F.desc(count_column)).take(MAX_HOT_KEYS)
    )
    return HotKeys((key,), tuple(top_counts), sum(top_counts.values()))


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join facts to a dimension, handling skew on the fact side.

    A dimension under the session's broadcast threshold is left for Spark to broadcast. A larger one
    is shuffled, with the facts' hot keys salted. ``how`` must be a join type that is evaluated per
    fact row: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = (on,) if isinstance(on, str) else tuple(on)
    hot_keys = (
        HotKeys(join_keys)
        if fits_single_task(facts) or fits_broadcast(dimension)
        else find_hot_keys(facts, *join_keys)
    )
    return (
        hot_keys.scatter(facts)
        .join(hot_keys.replicate(dimension), hot_keys.join_columns, how)
        .drop(SALT)
    )


def join_skewed(
    large_df: DataFrame,
    small_df: DataFrame,
    key: str,
    large_hot_keys: HotKeys | None = None,
    family: KeyGroupFn | None = None,
) -> DataFrame:
    """Inner-join tables that may both have duplicate join keys, such as unvalidated tables.

    Pass ``large_hot_keys`` if the larger table's hot keys are already known. If ``family`` is given,
    rows are shuffled by the key group it returns, and hot groups are detected and salted instead.
    """
    if family:
        return _join_by_key_group(large_df, small_df, key, family)
    if fits_broadcast(small_df):
        return large_df.join(small_df, key)
    large_df = large_df.dropna(subset=key)
    small_df = small_df.dropna(subset=key)
    dfs_to_sample = (small_df, large_df) if large_hot_keys is None else (small_df,)
    small_hot_keys, *detected = run_concurrently(
        large_df.sparkSession, lambda df: find_hot_keys(df, key), dfs_to_sample
    )
    large_df, small_df, join_keys = salt_both_sides(
        large_df, small_df, detected[0] if detected else large_hot_keys, small_hot_keys
    )
    return large_df.join(small_df, join_keys).drop(*join_keys[1:])


def _join_by_key_group(
    large_df: DataFrame, small_df: DataFrame, key: str, key_group_fn: KeyGroupFn
) -> DataFrame:
    spark = large_df.sparkSession
    sides = [
        df.dropna(subset=key).withColumn(KEY_GROUP, key_group_fn(F.col(key)))
        for df in (large_df, small_df)
    ]
    *sides, partition_keys = salt_both_sides(
        *sides, *run_concurrently(spark, lambda df: find_hot_keys(df, KEY_GROUP), sides)
    )
    large_df, small_df = (
        df.repartition(shuffle_partitions(spark), *partition_keys) for df in sides
    )
    # Force a sort-merge join: similar rows compress into small files, which Spark would mistake for a broadcastable table.
    return large_df.join(small_df.hint("merge"), [*partition_keys, key]).drop(
        *partition_keys
    )


def salt_both_sides(
    left: DataFrame, right: DataFrame, left_hot_keys: HotKeys, right_hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each hot key on its skewed side and replicate it on the other. Return both sides and the join keys."""
    right_only_hashes = tuple(set(right_hot_keys.hashes) - set(left_hot_keys.hashes))
    right_hot_keys = replace(
        right_hot_keys, hashes=right_only_hashes, salt=f"{SALT}_of_right"
    )
    join_keys = list(
        dict.fromkeys([*left_hot_keys.join_columns, *right_hot_keys.join_columns])
    )
    return (
        right_hot_keys.replicate(left_hot_keys.scatter(left)),
        left_hot_keys.replicate(right_hot_keys.scatter(right)),
        join_keys,
    )
