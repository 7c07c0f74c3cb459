"""Stay analytics: claim-to-stay matching, readmissions, care episodes and the daily census.

``encounters`` and ``claims`` are cleaned DataFrames (see ``plans.cleaning``) or silver fact tables.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.money import total
from claimlake.functions.times import MICROS_PER_DAY, instant, utc_date
from claimlake.operators.intervals import (
    Intervals,
    Points,
    with_interval_coverage,
    join_points_to_intervals,
)
from claimlake.operators.running import (
    RunningWindow,
    add_running_aggregates,
    asof_join,
    running_max,
    running_min,
    running_sum,
)
from claimlake.operators.skew import find_hot_keys
from claimlake.plans.cleaning import to_stay_intervals

INPATIENT = "INPATIENT"
READMISSION_DAYS = 30


def _claim_start_points(claims: DataFrame) -> Points:
    return Points(
        claims.select("claim_id", "patient_id", "claim_start_date"), "claim_start_date"
    )


def claims_in_stays(claims: DataFrame, stays: Intervals) -> DataFrame:
    """Range join each claim to every stay of the same patient that contains the claim's start date."""
    stay_bounds = stays.rows.select(
        "patient_id", "encounter_id", stays.start.alias("start"), stays.end.alias("end")
    )
    matches = join_points_to_intervals(
        _claim_start_points(claims),
        Intervals(stay_bounds, F.col("start"), F.col("end")),
        "patient_id",
    )
    return matches.select("patient_id", "encounter_id", "claim_id", "claim_start_date")


def assign_claims_to_encounters(
    claims: DataFrame, encounters: DataFrame, as_of: datetime
) -> DataFrame:
    """Assign each claim to the latest-starting stay that contains its start date, and count the matching stays.

    The encounter mart omits claims with a ``stay_count`` of 0 and overcounts those with more than 1.
    """
    recency_key = F.struct("encounter_date", "encounter_id")
    claim_starts = _claim_start_points(claims)
    assigned = with_interval_coverage(
        claim_starts, to_stay_intervals(encounters, as_of), "patient_id", recency_key
    )
    return assigned.select(
        *claim_starts.rows.columns,
        "best_cover.encounter_id",
        F.col("cover_count").alias("stay_count")
    )


def flag_readmissions(
    encounters: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Find the patient's next admission after each inpatient discharge and flag gaps of at most ``within_days``."""
    admissions = encounters.filter(F.col("encounter_type") == INPATIENT)
    admitted_at = F.col("encounter_date")
    discharged_at = F.col("discharge_date")
    discharges = (
        admissions.filter(discharged_at >= admitted_at)
        .select("encounter_id", "patient_id", admitted_at, discharged_at)
        .distinct()
    )
    with_next_admission = asof_join(
        discharges,
        admissions,
        "patient_id",
        -(F.unix_micros(discharged_at) + 1),
        -F.unix_micros(admitted_at),
        {"next_admission_date": running_min(admitted_at)},
    )
    gap_micros = F.unix_micros("next_admission_date") - F.unix_micros(discharged_at)
    return with_next_admission.withColumn(
        "readmitted",
        F.coalesce(gap_micros <= within_days * MICROS_PER_DAY, F.lit(False)),
    )


def build_care_episodes(encounters: DataFrame, as_of: datetime) -> DataFrame:
    """Merge each patient's overlapping or contiguous stays into episodes and sum the cost of each episode."""
    stays = to_stay_intervals(encounters, as_of)
    start = F.col("encounter_date")
    stays_by_start = encounters.groupBy("patient_id", start).agg(
        F.max(F.greatest(stays.start, stays.end)).alias("end"),
        F.count("*").alias("rows"),
        total("total_claim_cost").alias("cost"),
    )
    # Gaps and islands: a stay starts a new episode unless an earlier stay ends at or after its start.
    new_episode_flag = F.when(F.col("reach") >= start, 0).otherwise(1)
    with_episode_no = add_running_aggregates(
        stays_by_start,
        "patient_id",
        RunningWindow(start, {"reach": running_max(F.col("end"))}, exclusive=True),
        RunningWindow(start, {"episode_no": running_sum(new_episode_flag)}),
        hot=find_hot_keys(encounters, "patient_id"),
    )
    return with_episode_no.groupBy("patient_id", "episode_no").agg(
        F.min(start).alias("episode_start"),
        F.max("end").alias("episode_end"),
        F.sum("rows").alias("encounter_count"),
        total("cost").alias("total_claim_cost"),
    )


def compute_daily_census(encounters: DataFrame, as_of: datetime) -> DataFrame:
    """Count daily admissions, discharges and active stays per encounter type before ``as_of``.

    Each stay emits one admission event and at most one discharge event, regardless of its length.
    Events are aggregated by day first, so each window partition has at most one row per day.
    """
    admitted_at = F.col("encounter_date")
    discharged_at = F.col("discharge_date")
    day = F.col("day")
    last_day = utc_date(instant(as_of - timedelta(microseconds=1)))
    stay_end = F.when(discharged_at.isNotNull(), F.greatest(admitted_at, discharged_at))
    daily_counts = (
        encounters.filter(admitted_at < instant(as_of))
        .select(
            "encounter_type",
            F.posexplode(F.array(admitted_at, stay_end)).alias("leaves", "time"),
        )
        .withColumn("day", utc_date(F.col("time")))
        .filter(day <= last_day)
        .groupBy("encounter_type", day)
        .agg(
            F.count_if(F.col("leaves") == 0).alias("admitted"),
            F.count_if(F.col("leaves") == 1).alias("discharged"),
        )
    )
    day_window = Window.partitionBy("encounter_type").orderBy(day)
    running_census = daily_counts.withColumns(
        {
            "staying": F.sum(F.col("admitted") - F.col("discharged")).over(day_window),
            "quiet_until": F.coalesce(F.lead(day).over(day_window) - 1, last_day),
        }
    )
    census_days = F.sequence(
        day, F.when(F.col("staying") > 0, F.col("quiet_until")).otherwise(day)
    )
    admissions, discharges = (
        F.when(F.col("census_day") == day, F.col(name)).otherwise(0)
        for name in ("admitted", "discharged")
    )
    return running_census.withColumn("census_day", F.explode(census_days)).select(
        "encounter_type",
        "census_day",
        (F.col("staying") + discharges).alias("active_count"),
        admissions.alias("admissions"),
        discharges.alias("discharges"),
    )
