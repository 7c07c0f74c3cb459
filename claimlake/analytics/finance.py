"""Month-end reports: receivables, projected payments, cost per member and price indexes.

``postings``, ``claims`` and ``encounters`` are cleaned DataFrames (see ``plans.cleaning``). Rows are
aggregated by month before windowing, so the number of months bounds the size of each window partition.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.analytics.billing import TRANSFER_TYPES, priced_charges
from claimlake.analytics.payers import build_payer_periods
from claimlake.functions.money import add_amounts, safe_ratio, total
from claimlake.functions.times import instant, month_label, month_number
from claimlake.operators.ranking import exact_quantiles
from claimlake.operators.skew import join_dimension
from claimlake.plans.cleaning import CHARGE, UNASSIGNED, fill_null
from claimlake.runtime.scratch import materialize


def _last_full_month(as_of: datetime) -> Column:
    return month_number(instant(as_of)) - 1


def roll_forward_receivables(postings: DataFrame) -> DataFrame:
    """Roll receivables forward from opening to closing balance for each provider and month with postings.

    Transfers are excluded because they only reassign a balance. Other non-charge amounts count as adjustments.
    """
    transaction_type = F.col("transaction_type")
    amount = F.col("transaction_amount")
    monthly_totals = (
        postings.filter(
            transaction_type.isNull() | ~transaction_type.isin(*TRANSFER_TYPES)
        )
        .groupBy(
            fill_null("provider_id", UNASSIGNED),
            month_number(F.col("transaction_date")).alias("month"),
        )
        .agg(
            total(F.when(transaction_type == CHARGE, amount)).alias("charged"),
            total(F.when(~transaction_type.eqNullSafe(CHARGE), amount)).alias(
                "adjusted"
            ),
            total("payments").alias("paid"),
        )
        .withColumn(
            "change", add_amounts(F.col("charged"), F.col("adjusted"), -F.col("paid"))
        )
    )
    month_window = Window.partitionBy("provider_id").orderBy("month")
    opening_balance, closing_balance = (
        total("change", month_window.rowsBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (-1, 0)
    )
    return monthly_totals.select(
        "provider_id",
        month_label(F.col("month")).alias("year_month"),
        opening_balance.alias("opening_balance"),
        "charged",
        "adjusted",
        "paid",
        closing_balance.alias("closing_balance"),
    )


def build_payment_triangle(
    claims: DataFrame, postings: DataFrame, current_payers: DataFrame, as_of: datetime
) -> DataFrame:
    """Sum ``paid`` by payer, service ``month`` and payment ``lag`` in months, through the last full month.

    Claims are deduplicated by claim ID, keeping the earliest, to avoid double-counting payments.
    ``current_payers`` must have one ``payer_id`` per ``patient_id``.
    """
    claim_months = claims.select(
        "claim_id", "patient_id", month_number(F.col("claim_start_date")).alias("month")
    )
    claims_with_payer = join_dimension(
        claim_months, current_payers.select("patient_id", "payer_id"), "patient_id"
    )
    earliest_origin = F.min(F.struct("month", fill_null("payer_id", UNASSIGNED)))
    claim_origins = (
        claims_with_payer.groupBy("claim_id")
        .agg(earliest_origin.alias("origin"))
        .select("claim_id", "origin.*")
    )
    payments = (
        postings.filter("payments > 0")
        .groupBy("claim_id", month_number(F.col("transaction_date")).alias("paid_in"))
        .agg(total("payments").alias("paid"))
    )
    lag = F.greatest(F.col("paid_in") - F.col("month"), F.lit(0))
    return (
        payments.join(claim_origins, "claim_id")
        .filter(F.greatest("month", "paid_in") <= _last_full_month(as_of))
        .groupBy("payer_id", "month", lag.alias("lag"))
        .agg(total("paid").alias("paid"))
    )


def estimate_ultimate_payments(triangle: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate ultimate payments per payer and service month using the chain-ladder method.

    Assumes recent months follow the same development pattern as the payer's older months,
    up to the payer's longest observed payment lag.
    """
    age = F.col("age")
    lag = F.col("lag")
    step = F.col("step")
    with_age = triangle.withColumn("age", _last_full_month(as_of) - F.col("month"))
    # A lag with no payments has a development factor of 1, so only the payer's observed lags are needed.
    with_lags = with_age.withColumn(
        "lags", F.collect_set(lag).over(Window.partitionBy("payer_id"))
    )
    with_steps = with_lags.withColumn("step", F.explode("lags"))
    paid_before, paid_through = (
        total(F.when((age >= step) & lag_filter, F.col("paid")))
        for lag_filter in (lag < step, lag <= step)
    )
    link_ratios = with_steps.groupBy("payer_id", (step - 1).alias("age")).agg(
        F.try_divide(paid_through, paid_before).alias("growth")
    )

    monthly_paid = with_age.groupBy("payer_id", "month", age).agg(
        total("paid").alias("paid_to_date")
    )
    cumulative_factor = F.product("growth").over(
        Window.partitionBy("payer_id").orderBy(age.desc())
    )
    with_factors = monthly_paid.unionByName(
        link_ratios, allowMissingColumns=True
    ).withColumn("factor", cumulative_factor)
    factor = F.coalesce("factor", F.lit(1.0))
    return with_factors.dropna(subset="month").select(
        "payer_id",
        month_label(F.col("month")).alias("service_month"),
        "paid_to_date",
        factor.alias("development_factor"),
        (F.col("paid_to_date") * factor).alias("expected_paid"),
    )


def compute_member_months(encounters: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each payer's coverage per member per month (PMPM) for full months with members or encounters.

    A patient is attributed to the payer of their latest encounter as of month end. Each membership
    period emits one enrollment event and at most one disenrollment event, regardless of its length.
    """
    month = F.col("month")
    member_count = F.col("member_count")
    period_bounds = build_payer_periods(encounters).select(
        "payer_id", F.posexplode(F.array("valid_from", "valid_to"))
    )
    member_deltas = period_bounds.select(
        "payer_id",
        month_number(F.col("col")).alias("month"),
        (1 - 2 * F.col("pos")).alias("joined"),
    )
    visits = encounters.select(
        fill_null("payer_id", UNASSIGNED),
        month_number(F.col("encounter_date")).alias("month"),
        "payer_coverage",
    )
    month_window = Window.partitionBy("payer_id").orderBy(month)
    monthly_totals = (
        member_deltas.unionByName(visits, allowMissingColumns=True)
        .filter(month <= _last_full_month(as_of))
        .groupBy("payer_id", month)
        .agg(
            F.sum("joined").alias("joined"),
            F.count("payer_coverage"),
            total("payer_coverage"),
        )
        .toDF("payer_id", "month", "joined", "visits", "covered")
        .withColumn(
            "member_count", F.coalesce(F.sum("joined").over(month_window), F.lit(0))
        )
        .withColumn(
            "quiet_until",
            F.coalesce(F.lead(month).over(month_window) - 1, _last_full_month(as_of)),
        )
    )
    encounter_count, coverage = (
        F.when(F.col("each") == month, F.col(name)).otherwise(0)
        for name in ("visits", "covered")
    )
    return (
        monthly_totals.withColumn(
            "each", F.explode(F.sequence(month, F.col("quiet_until")))
        )
        .filter((member_count > 0) | (encounter_count > 0))
        .select(
            "payer_id",
            month_label(F.col("each")).alias("year_month"),
            member_count,
            encounter_count.alias("encounter_count"),
            coverage.alias("payer_coverage"),
            safe_ratio(coverage, member_count).alias("coverage_per_member"),
        )
    )


def compute_price_index(postings: DataFrame) -> DataFrame:
    """Divide each provider's charges by the same procedures' cost at median prices. Above 1 is more expensive."""
    charges = priced_charges(postings).select(
        "provider_id", "procedure_code", "transaction_amount"
    )
    median_prices = materialize(
        exact_quantiles(charges, "procedure_code", "transaction_amount", {"median": 50})
    )
    procedure_mix = (
        charges.dropna(subset="provider_id")
        .groupBy("provider_id", "procedure_code")
        .agg(
            F.count("*").alias("charges"), total("transaction_amount").alias("charged")
        )
    )
    charged_amount = total("charged")
    expected_amount = total("median", times=F.col("charges"))
    return (
        join_dimension(
            procedure_mix,
            median_prices.select("procedure_code", "median"),
            "procedure_code",
            "inner",
        )
        .groupBy("provider_id")
        .agg(
            F.sum("charges").alias("charge_count"),
            charged_amount.alias("charged_amount"),
            expected_amount.alias("expected_amount"),
            safe_ratio(charged_amount, expected_amount).alias("price_index"),
        )
    )
