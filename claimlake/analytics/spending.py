"""Patient spending trends and concentration. ``claims`` is the claims fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.money import (
    combine_amount_parts,
    safe_ratio,
    split_amount,
    total,
)
from claimlake.functions.times import month_label, month_number
from claimlake.operators.running import (
    RunningWindow,
    add_running_aggregates,
    running_sum,
)
from claimlake.operators.skew import join_dimension
from claimlake.runtime.scratch import materialize


def compute_rolling_spend(claims: DataFrame) -> DataFrame:
    """Compute each patient's monthly billed amount, with previous-month and trailing 12-month totals."""
    monthly_spend = claims.groupBy(
        "patient_id", month_number(F.col("claim_start_date")).alias("month")
    ).agg(total("total_billed_amount").alias("billed_month"))
    # Each window partition has one row per month, so its size is bounded regardless of a patient's claim count.
    patient_window = Window.partitionBy("patient_id").orderBy("month")
    trailing_year_window = patient_window.rangeBetween(-11, 0)
    return monthly_spend.select(
        "patient_id",
        month_label(F.col("month")).alias("year_month"),
        "billed_month",
        total("billed_month", over=patient_window.rangeBetween(-1, -1)).alias(
            "billed_previous_month"
        ),
        total("billed_month", over=trailing_year_window).alias("billed_12_months"),
        F.count("*").over(trailing_year_window).alias("active_months"),
    )


def compute_spend_concentration(claims: DataFrame) -> DataFrame:
    """Rank patients by billed amount, highest first, and compute their cumulative share of total billing."""
    billed = F.col("total_billed_amount")
    patient_totals = materialize(
        claims.groupBy("patient_id").agg(total(billed).alias("total_billed_amount"))
    )
    grand_total = patient_totals.agg(total(billed)).first()[0]

    # A global ranking is a running aggregate over a constant key, which is split into ranges like any hot key.
    amount_counts = materialize(
        patient_totals.groupBy(billed).agg(
            F.count("*").alias("tied"), F.lit(0).alias("everybody")
        )
    )
    tie_count = F.col("tied")
    units, fractions = (running_sum(part * tie_count) for part in split_amount(billed))
    spend_desc_window = RunningWindow(
        -billed,
        {"reached": running_sum(tie_count), "units": units, "fractions": fractions},
    )
    ranks = add_running_aggregates(
        amount_counts, "everybody", spend_desc_window
    ).select(
        billed,
        (F.col("reached") - tie_count + 1).alias("spend_rank"),
        safe_ratio(
            combine_amount_parts(F.col("units"), F.col("fractions")), F.lit(grand_total)
        ).alias("cumulative_share"),
    )
    return join_dimension(patient_totals, ranks, "total_billed_amount", "inner").select(
        "patient_id", *ranks.columns
    )
