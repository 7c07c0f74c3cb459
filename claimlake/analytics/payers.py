"""Payer analytics: claim attribution, membership periods, coverage rates and payment lags.

``encounters`` and ``claims`` are cleaned DataFrames (see ``plans.cleaning``) unless otherwise noted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import to_amount, to_time
from claimlake.functions.money import safe_ratio, total
from claimlake.functions.times import elapsed_days, utc_date
from claimlake.operators.ranking import exact_quantiles, max_per_key
from claimlake.operators.running import (
    RunningWindow,
    add_running_aggregates,
    asof_join,
    running_max,
    running_sum,
)
from claimlake.operators.skew import find_hot_keys, join_dimension
from claimlake.plans.cleaning import UNASSIGNED, fill_null


def compute_performance_at_service(
    claims: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Aggregate the claim fact table by the payer of the patient's latest encounter as of each claim's start."""
    attributed_claims = asof_join(
        claims.select(
            "patient_id",
            "claim_id",
            "claim_start_date",
            "total_billed_amount",
            "total_paid_amount",
        ),
        encounters,
        "patient_id",
        F.col("claim_start_date"),
        F.col("encounter_date"),
        {
            "last_visit": running_max(
                F.struct("encounter_date", "encounter_id", "payer_id")
            )
        },
    )
    return attributed_claims.groupBy(
        F.coalesce("last_visit.payer_id", F.lit(UNASSIGNED)).alias("payer_id")
    ).agg(
        F.count_distinct("claim_id").alias("total_claims_count"),
        total("total_billed_amount").alias("total_billed_amount"),
        total("total_paid_amount").alias("total_paid_amount"),
    )


def build_payer_periods(encounters: DataFrame) -> DataFrame:
    """Collapse each patient's consecutive same-payer encounters into SCD2 periods, each valid until the next starts."""
    start = F.col("encounter_date")
    visits = max_per_key(
        encounters, ["patient_id", "encounter_date"], ["encounter_id", "payer_id"]
    ).select("patient_id", start, fill_null("payer_id", UNASSIGNED))
    is_new_period = ~F.col("previous.payer_id").eqNullSafe(F.col("payer_id"))
    with_period_no = add_running_aggregates(
        visits,
        "patient_id",
        RunningWindow(
            start,
            {"previous": running_max(F.struct(start, "payer_id"))},
            exclusive=True,
        ),
        RunningWindow(start, {"opened": running_sum(is_new_period.cast("int"))}),
        hot=find_hot_keys(encounters, "patient_id"),
    )

    # Duplicate each period's first visit into the previous period to set that period's valid_to.
    is_closing_row = F.col("closes")
    closing_flags = F.when(
        is_new_period & (F.col("opened") > 1), F.lit([False, True])
    ).otherwise(F.lit([False]))
    return (
        with_period_no.withColumn("closes", F.explode(closing_flags))
        .groupBy(
            "patient_id",
            (F.col("opened") - is_closing_row.cast("int")).alias("period_no"),
        )
        .agg(
            F.min(F.when(~is_closing_row, F.col("payer_id"))).alias("payer_id"),
            F.min(start).alias("valid_from"),
            F.min(F.when(is_closing_row, start)).alias("valid_to"),
            F.count_if(~is_closing_row).alias("encounter_count"),
        )
    )


def build_coverage_rollup(encounters: DataFrame) -> DataFrame:
    """Roll up coverage rates by payer, encounter type and year, with subtotals at each ``depth``."""
    rollup_cols = ("payer_id", "encounter_type", "service_year")
    total_cost = total("total_claim_cost")
    total_coverage = total("payer_coverage")
    with_rollup_cols = encounters.withColumns(
        {
            "payer_id": fill_null("payer_id", UNASSIGNED),
            "service_year": F.year(utc_date(F.col("encounter_date"))),
        }
    )
    rollup = with_rollup_cols.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("encounter_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        total_cost.alias("total_claim_cost"),
        total_coverage.alias("payer_coverage"),
        safe_ratio(total_coverage, total_cost).alias("coverage_rate"),
    )
    return rollup.select("depth", *rollup.drop("depth").columns)


def compute_payment_lags(
    claims: DataFrame, transactions: DataFrame, current_payers: DataFrame
) -> DataFrame:
    """Compute the median and 90th percentile of days from claim start to first payment, per payer.

    ``transactions`` is bronze data because any posting with a positive payment counts.
    ``current_payers`` must have one ``payer_id`` per ``patient_id``.
    """
    first_payments = (
        transactions.filter(to_amount(F.col("payments")) > 0)
        .groupBy("claim_id")
        .agg(F.min(to_time(F.col("transaction_date"))).alias("paid_at"))
    )
    claim_start = F.col("claim_start_date")
    paid_at = F.col("paid_at")
    lag_days = F.when(
        paid_at.isNotNull(), F.greatest(elapsed_days(claim_start, paid_at), F.lit(0))
    )
    claims_with_payer = join_dimension(
        claims.select("patient_id", "claim_id", claim_start),
        current_payers.select("patient_id", "payer_id"),
        "patient_id",
    )
    lags = join_dimension(claims_with_payer, first_payments, "claim_id").select(
        fill_null("payer_id", UNASSIGNED), lag_days.alias("lag")
    )
    quantiles = exact_quantiles(
        lags, "payer_id", "lag", {"median_days": 50, "p90_days": 90}
    )
    return quantiles.withColumnsRenamed(
        {"row_count": "claim_count", "value_count": "paid_count"}
    )
