"""Entry points that run the reports and models directly on a folder of Parquet extracts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import (
    care,
    estimates,
    finance,
    models,
    network,
    payers,
    spending,
)
from claimlake.functions.times import run_time
from claimlake.operators.skew import find_hot_keys
from claimlake.plans import cleaning
from claimlake.plans.cleaned import CleanedExtracts
from claimlake.runtime.scratch import materialize
from claimlake.sources.catalog import ENCOUNTERS, PATIENTS, TRANSACTIONS
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.sources.warehouse import GOLD

# Models score the year leading up to the run time and train on all earlier data.
_HOLDOUT_PERIOD = timedelta(days=365)


def receivables_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly receivables per provider: opening balance, charges, adjustments, payments and closing balance."""
    return finance.roll_forward_receivables(CleanedExtracts(spark, folder).postings())


def provider_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each provider's price index, adjusted for procedure mix."""
    return finance.compute_price_index(CleanedExtracts(spark, folder).postings())


def patient_rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each patient's monthly billed amount with the previous month and the trailing twelve months."""
    return spending.compute_rolling_spend(CleanedExtracts(spark, folder).claims_fact())


def spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all patients by billed amount, highest first, with their cumulative share of spend."""
    return spending.compute_spend_concentration(
        CleanedExtracts(spark, folder).claims_fact()
    )


def payer_at_service_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sum billed and paid amounts by the patient's payer at the time of service."""
    extracts = CleanedExtracts(spark, folder)
    return payers.compute_performance_at_service(
        extracts.claims_fact(), extracts.encounters()
    )


def patient_payer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's payer history with validity periods."""
    return payers.build_payer_periods(CleanedExtracts(spark, folder).encounters())


def payer_coverage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up coverage rates by payer, encounter type and year, with subtotals."""
    return payers.build_coverage_rollup(CleanedExtracts(spark, folder).encounters())


def payment_lag_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days from claim start to first payment for each payer."""
    extracts = CleanedExtracts(spark, folder)
    current_payers = cleaning.latest_encounters(extracts.bronze(ENCOUNTERS))
    return payers.compute_payment_lags(
        extracts.claims(), extracts.bronze(TRANSACTIONS), current_payers
    )


def payer_payment_development(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return payments to date and estimated ultimate payments per payer and service month."""
    as_of = run_time(as_of)
    extracts = CleanedExtracts(spark, folder)
    current_payers = cleaning.latest_encounters(extracts.bronze(ENCOUNTERS))
    triangle = finance.build_payment_triangle(
        extracts.claims(), extracts.postings(), current_payers, as_of
    )
    return finance.estimate_ultimate_payments(materialize(triangle), as_of)


def payer_member_months(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each payer's monthly member count and coverage per member."""
    return finance.compute_member_months(
        CleanedExtracts(spark, folder).encounters(), run_time(as_of)
    )


def claims_in_stays(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Match each claim to every stay of the same patient that contains the claim's start date."""
    extracts = CleanedExtracts(spark, folder)
    return care.claims_in_stays(
        extracts.claims(),
        cleaning.to_stay_intervals(extracts.encounters(), run_time(as_of)),
    )


def claim_encounter_assignment(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Assign each claim to at most one stay and count its matching stays."""
    extracts = CleanedExtracts(spark, folder)
    return care.assign_claims_to_encounters(
        extracts.claims(), extracts.encounters(), run_time(as_of)
    )


def readmissions_30_day(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each inpatient discharge was followed by a readmission within 30 days."""
    return care.flag_readmissions(CleanedExtracts(spark, folder).encounters())


def care_episodes(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Merge each patient's overlapping stays into care episodes and sum the cost of each episode."""
    return care.build_care_episodes(
        CleanedExtracts(spark, folder).encounters(), run_time(as_of)
    )


def daily_census(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Count admissions, discharges and active stays by day and encounter type."""
    return care.compute_daily_census(
        CleanedExtracts(spark, folder).encounters(), run_time(as_of)
    )


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patient records that belong to the same person, matching on health card or name and birthdate."""
    return network.cluster_patient_identities(
        CleanedExtracts(spark, folder).bronze(PATIENTS)
    )


def provider_referral_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score providers by running PageRank on the graph of patient transitions between providers."""
    return network.compute_referral_rank(CleanedExtracts(spark, folder).encounters())


def approx_provider_reach(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each provider's yearly HyperLogLog sketches and estimate distinct patients by year and overall."""
    sketch_table = ParquetWarehouse.at(spark, target).table(
        GOLD, "gold_provider_reach_sketches"
    )
    sketch_table.replace(
        estimates.build_reach_sketches(CleanedExtracts(spark, folder).encounters())
    )
    return estimates.estimate_provider_reach(sketch_table.read())


def approx_charge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 price of each procedure."""
    return estimates.estimate_charge_quantiles(
        CleanedExtracts(spark, folder).postings()
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the claims, patients, providers and procedures that each account for at least 1% of transactions."""
    columns = ("claimid", "patientid", "providerid", "procedurecode")
    return estimates.find_heavy_hitters(
        CleanedExtracts(spark, folder).cells(TRANSACTIONS), columns
    )


def encounter_cost_model(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Predict encounter costs for the holdout year with a model trained on earlier encounters."""
    extracts = CleanedExtracts(spark, folder)
    return models.predict_costs(
        extracts.encounters(),
        extracts.bronze(PATIENTS),
        run_time(as_of) - _HOLDOUT_PERIOD,
    )


def readmission_risk_model(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Score readmission risk for inpatient discharges in the holdout year with a model trained on earlier ones."""
    as_of = run_time(as_of)
    extracts = CleanedExtracts(spark, folder)
    patients = extracts.bronze(PATIENTS)
    return models.score_readmission_risk(
        extracts.encounters(), patients, as_of - _HOLDOUT_PERIOD, as_of
    )


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patients into up to five segments by care utilization."""
    return models.segment_patients(CleanedExtracts(spark, folder).encounters())
