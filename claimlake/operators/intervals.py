"""Range joins and aggregations between points in time and closed intervals with the same key.

Joining on the key and filtering on time produces a Cartesian product per key. These operators
avoid that for hot keys, and only ``join_points_to_intervals`` generates point-interval pairs at
all. An interval that ends before it starts is treated as empty.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from claimlake.operators.running import (
    RunningWindow,
    add_running_aggregates,
    running_sum,
)
from claimlake.operators.skew import (
    MAX_HOT_KEYS,
    HotKeys,
    find_frequent_keys,
    find_hot_keys,
    join_dimension,
    salt_both_sides,
)
from claimlake.runtime.scratch import materialize
from claimlake.runtime.session import run_concurrently
from claimlake.runtime.sizes import shuffle_partitions

# Grid cell widths for visits, stays, and intervals spanning months or years.
_CELL_WIDTHS = (MICROS_PER_HOUR, MICROS_PER_DAY, 32 * MICROS_PER_DAY)
_CELLS_BEFORE_NEXT_GRID = 16

# Timestamps before 1970 are clamped to the first cell and those after 2070 to the last, so a
# sentinel such as 9999-12-31 does not explode into a hundred thousand rows.
_GRID_END = 36_525 * MICROS_PER_DAY

# Cell width that maps every timestamp to a single cell.
_FULL_GRID_WIDTH = 2 * _GRID_END


@dataclass(frozen=True)
class Points:
    """Point-in-time rows with a non-null timestamp in the column named by ``at``."""

    rows: DataFrame
    at: str


@dataclass(frozen=True)
class Intervals:
    """Interval rows with inclusive, non-null ``start`` and ``end`` bounds."""

    rows: DataFrame
    start: Column
    end: Column


def time_cell(timestamp: Column, width: Column) -> Column:
    """Return the zero-based grid cell index of a timestamp, for cells of ``width`` microseconds."""
    return F.floor(
        F.least(F.greatest(F.unix_micros(timestamp), F.lit(0)), F.lit(_GRID_END))
        / width
    )


def join_points_to_intervals(
    points: Points, intervals: Intervals, key: str
) -> DataFrame:
    """Join each point to every interval with the same key that contains it.

    Non-hot keys are joined directly. For hot keys, each interval is binned into the cells it
    overlaps in the finest grid suited to its length, and each point into its cell in every grid,
    so a pair matches in at most one cell. Cells that are themselves hot, e.g. when timestamps
    only have date precision, are salted.
    """
    spark = points.rows.sparkSession
    start = F.col("_start")
    end = F.col("_end")
    point_time = F.col(points.at)
    intervals_df = intervals.rows.withColumns(
        {"_start": intervals.start, "_end": intervals.end}
    )
    hot_keys = find_frequent_keys(
        points.rows.select(key).union(intervals_df.select(key)), key
    )
    if not hot_keys:
        return (
            points.rows.join(intervals_df, key)
            .filter(point_time.between(start, end))
            .drop("_start", "_end")
        )

    is_hot = hot_keys.matches() if len(hot_keys.hashes) < MAX_HOT_KEYS else F.lit(True)
    binned_dfs = _bin_points(points, is_hot), _bin_intervals(intervals_df, is_hot)
    hot_cells = run_concurrently(
        spark,
        lambda df: find_frequent_keys(df.filter(is_hot), key, "_width", "_cell"),
        binned_dfs,
    )
    *salted_dfs, join_keys = salt_both_sides(*binned_dfs, *hot_cells)
    # Based on byte size alone, Spark would broadcast or coalesce small inputs that produce a very large join output.
    partitioned_points, partitioned_intervals = (
        df.repartition(shuffle_partitions(spark), *join_keys) for df in salted_dfs
    )
    pairs = partitioned_points.join(
        partitioned_intervals.hint("merge"), join_keys
    ).filter(point_time.between(start, end))
    return pairs.drop("_start", "_end", *join_keys[1:])


def sum_within_intervals(
    intervals: Intervals,
    points: Points,
    key: str,
    values: Mapping[str, Column],
    stored: bool = False,
) -> DataFrame:
    """Sum ``values`` over the points in each interval, returning 0 for intervals with no points.

    Each sum is the running total at the interval's end minus the total just before its start, so
    the cost is independent of interval overlap. One pass computes both, and the end event carries
    the interval's row, so non-hot keys are shuffled only once. Results are exact for integer and
    decimal values. Set ``stored`` to skip materializing inputs that are already materialized.
    """
    is_valid = F.coalesce(intervals.start <= intervals.end, F.lit(False))
    is_end = F.col("_is_end") == 1
    bounds = F.array(F.unix_micros(intervals.start) - 1, F.unix_micros(intervals.end))
    intervals_df = intervals.rows.select(
        key,
        F.monotonically_increasing_id().alias("_interval"),
        F.when(is_valid, bounds).otherwise(F.lit([0, 0])).alias("_times"),
        F.struct(*intervals.rows.drop(key).columns, is_valid.alias("_is_valid")).alias(
            "_row"
        ),
    )
    value_columns = (value.alias(name) for name, value in values.items())
    points_df = points.rows.select(
        key, F.array(F.unix_micros(points.at)).alias("_times"), *value_columns
    )
    combined_df = intervals_df.unionByName(points_df, allowMissingColumns=True)
    events = (
        (combined_df if stored else materialize(combined_df))
        .select(
            key,
            "_interval",
            "_row",
            F.posexplode("_times").alias("_is_end", "_time"),
            *values,
        )
        .withColumn("_row", F.when(is_end, F.col("_row")))
    )
    running_window = RunningWindow(
        F.col("_time"), {name: running_sum(F.col(name)) for name in values}
    )
    interval_columns = [
        key if name == key else F.col("_row")[name].alias(name)
        for name in intervals.rows.columns
    ]

    def diff_running_totals(name: str) -> Column:
        signed_total = F.when(is_end, F.col(name)).otherwise(-F.col(name))
        return F.sum(signed_total).over(Window.partitionBy(key, "_interval"))

    def compute_interval_sums(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        totals = add_running_aggregates(df, key, running_window, hot=hot_keys).dropna(
            subset="_interval"
        )
        end_events = totals.withColumns(
            {name: diff_running_totals(name) for name in values}
        ).filter(is_end)
        sums = (
            F.coalesce(F.when(F.col("_row._is_valid"), F.col(name)), F.lit(0)).alias(
                name
            )
            for name in values
        )
        return end_events.select(*interval_columns, *sums)

    hot_keys = find_hot_keys(events, key)
    non_hot_df = compute_interval_sums(
        events.filter(~hot_keys.matches()), HotKeys((key,))
    )
    return (
        non_hot_df.union(
            compute_interval_sums(events.filter(hot_keys.matches()), hot_keys)
        )
        if hot_keys
        else non_hot_df
    )


def with_interval_coverage(
    points: Points, intervals: Intervals, key: str, priority: Column
) -> DataFrame:
    """Add the count (``cover_count``) and highest priority (``best_cover``) of the intervals containing each point.

    Ranking each key's distinct timestamps turns every interval into a range of ranks. Each range
    is split into a few aligned blocks with power-of-two sizes, as in a segment tree. Intervals
    are aggregated per block, and each point looks up its enclosing block at every level.
    """
    ranked = materialize(_rank_timestamps(points, intervals, key, priority))
    max_level = (
        ranked.agg(F.max(_floor_log2(F.expr("_last - _first + 1")))).first()[0] or 0
    )
    block_keys = [key, "_level", "_block"]
    best_cover = F.max("best_cover").alias("best_cover")

    interval_blocks = _split_into_aligned_blocks(ranked.filter("_is_interval"))
    block_coverage = materialize(
        interval_blocks.groupBy(block_keys).agg(
            F.count("*").alias("cover_count"), best_cover
        )
    )
    point_blocks = _enclosing_blocks(
        ranked.filter("NOT _is_interval"), max_level
    ).select(*block_keys, points.at)
    coverage = join_dimension(
        point_blocks, block_coverage, block_keys, "inner"
    ).groupBy(key, points.at)
    coverage = coverage.agg(F.sum("cover_count").alias("cover_count"), best_cover)
    return join_dimension(points.rows, coverage, [key, points.at]).fillna(
        {"cover_count": 0}
    )


def _grid_cell(time_column: str) -> Column:
    return time_cell(F.col(time_column), F.col("_width"))


def _bin_points(points: Points, is_hot: Column) -> DataFrame:
    widths = F.when(is_hot, F.lit(list(_CELL_WIDTHS))).otherwise(
        F.lit([_FULL_GRID_WIDTH])
    )
    return points.rows.withColumn("_width", F.explode(widths)).withColumn(
        "_cell", _grid_cell(points.at)
    )


def _bin_intervals(intervals_df: DataFrame, is_hot: Column) -> DataFrame:
    duration = F.unix_micros("_end") - F.unix_micros("_start")
    *finer_widths, coarsest_width = _CELL_WIDTHS
    cell_width = F.coalesce(
        *(
            F.when(duration <= width * _CELLS_BEFORE_NEXT_GRID, width)
            for width in finer_widths
        ),
        F.lit(coarsest_width),
    )
    overlapping_cells = F.when(
        duration >= 0, F.sequence(_grid_cell("_start"), _grid_cell("_end"))
    )
    with_width_df = intervals_df.withColumn(
        "_width", F.when(is_hot, cell_width).otherwise(_FULL_GRID_WIDTH)
    )
    return with_width_df.withColumn("_cell", F.explode(overlapping_cells))


def _rank_timestamps(
    points: Points, intervals: Intervals, key: str, priority: Column
) -> DataFrame:
    """Map each distinct timestamp, and each interval containing one, to a 1-based rank range ``_first.._last``."""

    def build_bounds(
        exclusive_start: Column, inclusive_end: Column, is_interval: bool
    ) -> list[Column]:
        return [
            exclusive_start.alias("_before"),
            inclusive_end.alias("_through"),
            F.lit(is_interval).alias("_is_interval"),
        ]

    start, end, point_time = map(
        F.unix_micros, (intervals.start, intervals.end, points.at)
    )
    distinct_times = materialize(
        points.rows.select(key, *build_bounds(point_time, point_time, False)).distinct()
    )
    ranges = intervals.rows.select(
        key, *build_bounds(start - 1, end, True), priority.alias("best_cover")
    )
    point_count = running_sum((~F.col("_is_interval")).cast("int"))
    ranked = add_running_aggregates(
        ranges.unionByName(distinct_times, allowMissingColumns=True),
        key,
        RunningWindow(F.col("_before"), {"_earlier": point_count}),
        RunningWindow(F.col("_through"), {"_last": point_count}),
    )
    timestamp = F.timestamp_micros("_through").alias(points.at)
    first_rank = F.expr("if(_is_interval, _earlier + 1, _last) AS _first")
    return ranked.select(
        key, "_is_interval", "best_cover", timestamp, first_rank, "_last"
    ).filter("_first <= _last")


def _floor_log2(number: Column) -> Column:
    return F.length(F.bin(number)) - 1


def _split_into_aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range ``_first.._last`` into blocks; ``_block`` at ``_level`` starts at ``_block * 2 ** _level``.

    At each level, only the first and last blocks inside a range can lack the sibling
    needed to merge into a parent block.
    """
    first_block = F.expr("shiftright(_first - 1, _level) + 1")
    last_block = F.expr("shiftright(_last + 1, _level) - 1")
    unpaired_blocks = F.array(
        F.when(first_block % 2 == 1, first_block),
        F.when(last_block % 2 == 0, last_block),
    )
    return (
        ranges.withColumn(
            "_level",
            F.explode(F.sequence(F.lit(0), _floor_log2(F.expr("_last - _first + 1")))),
        )
        .filter(first_block <= last_block)
        .withColumn("_block", F.explode(unpaired_blocks))
        .dropna(subset="_block")
    )


def _enclosing_blocks(ranked_times: DataFrame, max_level: int) -> DataFrame:
    """Return the block containing each timestamp's rank at every level, skipping block 0, which no range fills."""
    levels = F.sequence(
        F.lit(0), F.least(_floor_log2(F.col("_last")), F.lit(max_level))
    )
    return ranked_times.withColumn("_level", F.explode(levels)).withColumn(
        "_block", F.expr("shiftright(_last, _level)")
    )
