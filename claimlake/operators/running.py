"""Running aggregates per key that do not require a key's rows to fit in one task.

A window function sends all rows of a key to one task, which is fine for non-hot keys. Hot keys
are instead range-partitioned at sampled boundaries into slices that are windowed independently.
Each slice's offset from the preceding slices is computed from one subtotal per slice. Sampling
only determines the boundaries: every row is processed, and the result matches a plain window.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from claimlake.functions.evaluation import evaluate_once
from claimlake.operators.skew import SALT, HotKeys, find_hot_keys, deterministic_salt
from claimlake.runtime.scratch import materialize
from claimlake.runtime.sizes import shuffle_partitions

# Limits the size of both broadcasts below: at most this many boundaries, and two slices per boundary plus one per key.
MAX_SLICE_BOUNDARIES = 65_535

# Sampled boundaries produce uneven slices. Using many slices per partition averages out the differences.
_SLICES_PER_PARTITION = 16
_MIN_ROWS_PER_SLICE = 8
_SLICED_ROWS_PER_TASK = 1_000_000

_POSITION = "_position"
_SLICE = "_slice"
_IS_PROBE = "_is_probe"


@dataclass(frozen=True)
class Measure:
    """A value expression, its aggregate function, and a null-safe function to merge two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Measure:
    return Measure(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column) -> Measure:
    return Measure(value, F.max, F.greatest)


def running_min(value: Column) -> Measure:
    return Measure(value, F.min, F.least)


@dataclass(frozen=True)
class RunningWindow:
    """A cumulative window over each key's rows that adds one column per measure.

    Each measure is aggregated over the rows at or before the current ``position``, which must be
    orderable and non-null. With ``exclusive``, only preceding rows are included, and positions
    must be unique within a key. A measure over an empty frame is null.
    """

    position: Column
    measures: Mapping[str, Measure]
    exclusive: bool = False

    def prepared(self, df: DataFrame) -> DataFrame:
        """Add the position column and initialize each measure's output column with its input value."""
        return df.withColumns(
            {_POSITION: self.position}
            | {name: measure.value for name, measure in self.measures.items()}
        )

    def window(self, *partition_columns: str) -> WindowSpec:
        ordered = Window.partitionBy(*partition_columns).orderBy(_POSITION)
        if self.exclusive:
            return ordered.rowsBetween(Window.unboundedPreceding, -1)
        return ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def each(self, build_column: Callable[[str, Measure], Column]) -> dict[str, Column]:
        return {
            name: build_column(name, measure).alias(name)
            for name, measure in self.measures.items()
        }


def add_running_aggregates(
    df: DataFrame, key: str, *windows: RunningWindow, hot: HotKeys | None = None
) -> DataFrame:
    """Apply running windows partitioned by a non-null key. Each window may use the results of earlier ones.

    Non-hot keys are shuffled once for all windows and never materialized. If any key is hot, ``df``
    is scanned again to select its rows, so materialize it first if it is expensive to compute.
    Pass ``hot`` if the hot keys are already known or are cheaper to find upstream.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    non_hot_df = df.filter(~hot.matches())
    for running_window in windows:
        non_hot_df = _aggregate_over_keys(non_hot_df, key, running_window)
    if not hot:
        return non_hot_df

    hot_df = df.filter(hot.matches())
    for running_window in windows:
        hot_df = _aggregate_over_slices(hot_df, key, running_window, hot.estimated_rows)
    return non_hot_df.unionByName(hot_df)


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_at: Column,
    event_at: Column,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """As-of join: add to each probe row the measures over events with the same key at or before its position.

    Probes and events are unioned into one timeline, so no probe-event pairs are generated.
    Negate both positions for a forward-looking join. ``probes`` is computed only once.
    """
    hot_keys = find_hot_keys(probes.select(key).union(events.select(key)), key)
    tagged_probes = (materialize(probes) if hot_keys else probes).withColumns(
        {"_at": probe_at, _IS_PROBE: F.lit(True)}
    )
    values = [measure.value.alias(name) for name, measure in measures.items()]
    timeline = tagged_probes.unionByName(
        events.select(key, event_at.alias("_at"), *values), allowMissingColumns=True
    )
    timeline_measures = {
        name: replace(measure, value=F.col(name)) for name, measure in measures.items()
    }
    return (
        add_running_aggregates(
            timeline, key, RunningWindow(F.col("_at"), timeline_measures), hot=hot_keys
        )
        .filter(_IS_PROBE)
        .drop("_at", _IS_PROBE)
    )


def _aggregate_over_keys(
    df: DataFrame, key: str, running_window: RunningWindow
) -> DataFrame:
    aggregates = running_window.each(
        lambda name, measure: measure.aggregate(F.col(name)).over(
            running_window.window(key)
        )
    )
    return running_window.prepared(df).withColumns(aggregates).drop(_POSITION)


def _aggregate_over_slices(
    df: DataFrame, key: str, running_window: RunningWindow, estimated_rows: int
) -> DataFrame:
    materialized = materialize(running_window.prepared(df))
    sliced = _assign_slices(materialized, key, estimated_rows)
    # Rows on a boundary share one position and get their entire result from the slice offset. They
    # need not be co-located, so they are salted to handle skew on a single position as well.
    salted = sliced.withColumn(
        SALT,
        F.when(_is_boundary_slice(), deterministic_salt(materialized)).otherwise(0),
    )
    partitioned = salted.repartition(
        _task_count(df.sparkSession, estimated_rows), key, _SLICE, SALT
    )
    slice_window = running_window.window(key, _SLICE, SALT)
    local_aggs = running_window.each(
        lambda name, measure: measure.aggregate(
            F.when(~_is_boundary_slice(), F.col(name))
        ).over(slice_window)
    )
    merged_aggs = running_window.each(
        lambda name, measure: measure.merge(F.col("_inherited")[name], F.col(name))
    )
    joined = partitioned.withColumns(local_aggs).join(
        F.broadcast(_compute_slice_offsets(sliced, key, running_window)),
        [key, _SLICE],
        "left",
    )
    return joined.withColumns(merged_aggs).select(materialized.drop(_POSITION).columns)


def _task_count(spark: SparkSession, row_count: int) -> int:
    """Size tasks by row count. A key's rows compress so well that Spark would coalesce its slices based on bytes."""
    return min(
        shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, row_count // _SLICED_ROWS_PER_TASK),
    )


def _assign_slices(df: DataFrame, key: str, estimated_rows: int) -> DataFrame:
    """Assign ordered slice IDs per key: 2n for rows on the n-th boundary, 2n + 1 for rows between it and the next."""
    target_boundaries = min(
        _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession),
        MAX_SLICE_BOUNDARIES // 2,
    )
    max_boundaries = 2 * target_boundaries - 1
    fraction = min(target_boundaries / estimated_rows, 1 / _MIN_ROWS_PER_SLICE)
    sampled = df.select(key, _POSITION).sample(fraction, seed=0).limit(max_boundaries)
    # Materialize so that every consumer sees the same boundaries.
    boundaries = materialize(
        sampled.groupBy(key).agg(F.sort_array(F.collect_set(_POSITION)).alias("_cuts"))
    )

    # Binary search for the number of boundaries at or before each row, with one projection per step.
    search_df = df.join(F.broadcast(boundaries), key, "left").withColumn(
        "_passed", F.lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"_passed + {2**bit}"
        step = F.expr(
            f"if(get(_cuts, {candidate} - 1) <= {_POSITION}, {candidate}, _passed)"
        )
        search_df = search_df.withColumn("_passed", step)
    slice_id = F.expr(
        f"if(get(_cuts, _passed - 1) = {_POSITION}, 2 * _passed, 2 * _passed + 1)"
    )
    # Prevent the optimizer from inlining the steps into one expression, which would triple in size per step.
    return search_df.withColumn(_SLICE, evaluate_once(slice_id)).drop(
        "_cuts", "_passed"
    )


def _compute_slice_offsets(
    sliced: DataFrame, key: str, running_window: RunningWindow
) -> DataFrame:
    """Aggregate each measure over the preceding slices. In inclusive windows, a boundary slice also includes itself."""
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    includes_current = (
        F.lit(False) if running_window.exclusive else _is_boundary_slice()
    )

    def compute_offset(name: str, measure: Measure) -> Column:
        subtotal = F.col(name)
        return measure.merge(
            measure.aggregate(subtotal).over(preceding_slices),
            F.when(includes_current, subtotal),
        )

    subtotals = running_window.each(
        lambda name, measure: measure.aggregate(F.col(name))
    )
    slices = sliced.groupBy(key, _SLICE).agg(*subtotals.values())
    return slices.select(
        key,
        _SLICE,
        F.struct(*running_window.each(compute_offset).values()).alias("_inherited"),
    )


def _is_boundary_slice() -> Column:
    return F.col(_SLICE) % 2 == 0
