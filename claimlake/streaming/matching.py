"""Match a stream of claims to a stream of stays, with no limit on how late either can arrive.

No row can be evicted, so a stream-stream join would hold both tables in the executors' state
stores and fetch each candidate individually. Instead, the event history is stored in a Parquet
table sorted by time. Each micro-batch is joined with itself and with the periods of that table
that it overlaps, which is as fast as a batch join.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.analytics.care import claims_in_stays
from claimlake.functions.times import MICROS_PER_DAY
from claimlake.operators.frames import empty_frame
from claimlake.operators.intervals import Intervals, time_cell
from claimlake.runtime.sizes import fits_broadcast
from claimlake.streaming.sinks import AppendTable, RunOptions, SortedTable, start_stream

# Events are binned by start period. Stays that extend past the next period use _LONG_STAY_PERIOD instead.
_PERIOD_MICROS = 16 * MICROS_PER_DAY
_LONG_STAY_PERIOD = -1


def _period(column: str) -> Column:
    return time_cell(F.col(column), F.lit(_PERIOD_MICROS))


def _to_events(claims_df: DataFrame, encounters_df: DataFrame) -> DataFrame:
    """Union claims and completed stays into one event schema, treating claims as zero-length intervals."""
    columns = ("patient_id", "id", "start", "end", "is_stay")
    points_df = claims_df.select(
        "patient_id", "claim_id", "claim_start_date", "claim_start_date", F.lit(False)
    )
    intervals_df = encounters_df.select(
        "patient_id", "encounter_id", "encounter_date", "discharge_date", F.lit(True)
    )
    events_df = (
        intervals_df.toDF(*columns)
        .filter(F.col("start") <= F.col("end"))
        .union(points_df.toDF(*columns))
    )
    is_long_stay = _period("end") > _period("start") + 1
    return events_df.withColumn(
        "period", F.when(is_long_stay, _LONG_STAY_PERIOD).otherwise(_period("start"))
    )


def _pairs(claim_events_df: DataFrame, stay_events_df: DataFrame) -> DataFrame:
    claims_df = claim_events_df.filter("NOT is_stay").selectExpr(
        "patient_id", "id AS claim_id", "start AS claim_start_date"
    )
    stays_df = stay_events_df.filter("is_stay").select(
        "patient_id", F.col("id").alias("encounter_id"), "start", "end"
    )
    return claims_in_stays(claims_df, Intervals(stays_df, F.col("start"), F.col("end")))


def _collect_affected_periods(events_df: DataFrame) -> tuple[set[int], set[int]]:
    """Collect the periods containing a claim and those overlapping a stay. The date range bounds both sets."""
    periods = (
        events_df.select(
            "is_stay", F.explode(F.sequence(_period("start"), _period("end")))
        )
        .distinct()
        .collect()
    )
    return {period for is_stay, period in periods if not is_stay}, {
        period for is_stay, period in periods if is_stay
    }


def _filter_candidate_events(
    history_df: DataFrame, periods: Collection[int], new_df: DataFrame
) -> DataFrame:
    """Filter past events to the given periods, and to the batch's patients if their IDs can be broadcast."""
    pruned_df = history_df.filter(F.col("period").isin(sorted(periods)))
    patients_df = new_df.select("patient_id").distinct()
    return (
        pruned_df.join(F.broadcast(patients_df), "patient_id", "left_semi")
        if fits_broadcast(patients_df)
        else pruned_df
    )


class StayMatcher:
    """Appends each claim-stay pair to ``pairs_table`` in the micro-batch where the later of the two arrives."""

    def __init__(self, pairs_table: AppendTable):
        self._pairs = pairs_table
        self._seen = SortedTable(
            pairs_table.table.companion("seen"), ("is_stay", "period")
        )

    def follow(
        self,
        claims_df: DataFrame,
        encounters_df: DataFrame,
        options: RunOptions = RunOptions(),
    ) -> StreamingQuery:
        """Start or resume matching streams of cleaned claims and encounters. Open stays are never matched."""
        events_df = _to_events(claims_df, encounters_df)
        empty_df = empty_frame(events_df.sparkSession, events_df.schema)
        self._pairs.create_for(_pairs(empty_df, empty_df))
        return start_stream(
            events_df, "append", self._match_batch, self._pairs.table, options
        )

    def _match_batch(self, events_df: DataFrame, batch_id: int) -> None:
        if self._pairs.holds(batch_id):
            return
        self._seen.write_batch(
            events_df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )
        new_df = self._seen.newest_part().filter(F.col("batch") == batch_id)
        history_df = self._seen.read().filter(F.col("batch") < batch_id)

        claim_periods, stay_periods = _collect_affected_periods(new_df)
        old_stays_df = _filter_candidate_events(
            history_df,
            {
                _LONG_STAY_PERIOD,
                *claim_periods,
                *(period - 1 for period in claim_periods),
            },
            new_df,
        )
        old_claims_df = _filter_candidate_events(history_df, stay_periods, new_df)
        self._pairs.write_batch(
            _pairs(new_df, new_df.unionByName(old_stays_df)).union(
                _pairs(old_claims_df, new_df)
            ),
            batch_id,
        )
