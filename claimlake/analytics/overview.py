"""Summary reports on patients, stays and billing that run directly on a folder of Parquet extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.money import safe_ratio, total
from claimlake.functions.times import age_years, instant, run_time, year_month
from claimlake.operators.skew import join_dimension
from claimlake.plans.cleaned import CleanedExtracts


def age_distribution(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Count patient records by age and gender."""
    age = age_years(F.col("date_of_birth"), instant(run_time(as_of))).alias("age")
    return (
        CleanedExtracts(spark, folder)
        .patients()
        .groupBy(age, "gender")
        .agg(F.count("*").alias("patient_count"))
    )


def stay_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters by type and length of stay in days."""
    encounters = CleanedExtracts(spark, folder).encounters()
    return encounters.groupBy("encounter_type", "length_of_stay_days").agg(
        F.count("*").alias("encounter_count")
    )


def monthly_claim_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count claims by start month."""
    month = year_month(F.col("claim_start_date")).alias("year_month")
    return (
        CleanedExtracts(spark, folder)
        .claims()
        .groupBy(month)
        .agg(F.count("*").alias("claim_count"))
    )


def collection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each claim's paid-to-billed ratio, or 0 if nothing was billed."""
    billed = F.col("total_billed_amount")
    paid = F.col("total_paid_amount")
    claims = CleanedExtracts(spark, folder).claims_fact()
    return claims.select(
        "claim_id", billed, paid, safe_ratio(paid, billed).alias("collection_rate")
    )


def provider_posting_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum transaction amounts and payments by provider and transaction type."""
    group_keys = ["provider_id", "transaction_type"]
    postings = CleanedExtracts(spark, folder).postings().dropna(subset=group_keys)
    return postings.groupBy(group_keys).agg(
        total("transaction_amount").alias("total_amount"),
        total("payments").alias("total_payments"),
    )


def payer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact counts of distinct patients and providers per payer."""
    insured_encounters = (
        CleanedExtracts(spark, folder).encounters().dropna(subset="payer_id")
    )
    return insured_encounters.groupBy("payer_id").agg(
        F.count_distinct("patient_id").alias("patient_count"),
        F.count_distinct("provider_id").alias("provider_count"),
    )


def care_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct patient-provider pairs with at least one encounter."""
    return (
        CleanedExtracts(spark, folder)
        .encounters()
        .select("patient_id", "provider_id")
        .dropna()
        .distinct()
    )


def encounters_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return all encounters sorted by cost in descending order."""
    encounters = CleanedExtracts(spark, folder).encounters()
    encounter_costs = encounters.select(
        "encounter_id", "patient_id", "encounter_type", "total_claim_cost"
    )
    return encounter_costs.orderBy(F.desc("total_claim_cost"), "encounter_id")


def cost_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate encounter count and cost by payer ownership (private, government, or other/unknown)."""
    extracts = CleanedExtracts(spark, folder)
    total_cost = total("total_claim_cost").alias("total_claim_cost")
    payer_totals = (
        extracts.encounters()
        .groupBy("payer_id")
        .agg(F.count("*").alias("encounters"), total_cost)
    )
    with_ownership = payer_totals.join(
        extracts.payers().select("payer_id", "ownership"), "payer_id", "left"
    )
    return with_ownership.groupBy("ownership").agg(
        F.sum("encounters").alias("encounter_count"), total_cost
    )


def claims_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct claims by patient city, excluding claims with no matching patient record."""
    extracts = CleanedExtracts(spark, folder)
    claims = extracts.claims().select("patient_id", "claim_id")
    claims_with_city = join_dimension(
        claims,
        extracts.patients().select("patient_id", "city").distinct(),
        "patient_id",
        "inner",
    )
    return claims_with_city.groupBy("city").agg(
        F.count_distinct("claim_id").alias("claim_count")
    )


def patient_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient record with its total encounter cost, or 0 if it has no encounters."""
    extracts = CleanedExtracts(spark, folder)
    costs = (
        extracts.encounters()
        .groupBy("patient_id")
        .agg(total("total_claim_cost").alias("total_claim_cost"))
    )
    return join_dimension(
        extracts.patients().select("patient_id", "first_name", "last_name"),
        costs,
        "patient_id",
    ).fillna(0.0)
