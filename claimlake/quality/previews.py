"""Previews of individual cleaning steps and validation rules on a folder of Parquet extracts.

Use these when onboarding a new sender to see how each step handles their data. Nothing is persisted.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cells import is_number, to_amount, to_time
from claimlake.functions.money import total
from claimlake.functions.text import recode, title_case
from claimlake.functions.times import run_time
from claimlake.plans import cleaning, silver
from claimlake.plans.bronze import add_lineage
from claimlake.plans.layer import add_run_timestamp
from claimlake.quality.profiling import report_per_source
from claimlake.sources import csv_text
from claimlake.sources.catalog import (
    CLAIMS,
    ENCOUNTERS,
    NEXT_PATIENTS,
    PATIENTS,
    TRANSACTIONS,
)
from claimlake.sources.extracts import Extracts
from claimlake.sources.warehouse import SILVER
from claimlake.validation.checks import find_failure_cases
from claimlake.validation.contract import Contract, Field

# Accepted values for the encounter class.
ENCOUNTER_CLASSES = (
    "ambulatory",
    "outpatient",
    "wellness",
    "emergency",
    "inpatient",
    "urgentcare",
    "virtual",
    "home",
    "hospice",
)


def _row_count() -> Column:
    return F.count("*").alias("row_count")


def _find_violations(df: DataFrame, key: str, *fields: Field) -> DataFrame:
    return find_failure_cases(
        df, Contract("preview", (Field(key, nullable=True), *fields))
    )


def extract_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the five extracts."""
    return report_per_source(
        spark, lambda source: Extracts(spark, folder).raw(source).agg(_row_count())
    )


def clinic_header_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List each header variant in the clinic files and the column name it maps to."""
    return csv_text.header_spellings(
        Extracts(spark, folder).encounter_files(), ENCOUNTERS
    )


def renamed_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claims with standardized column names and unmodified values."""
    return Extracts(spark, folder).renamed(CLAIMS)


def encounters_with_lineage(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the encounters with lineage columns, as they would be stored in bronze."""
    return add_lineage(
        Extracts(spark, folder).bronze(ENCOUNTERS),
        ENCOUNTERS.file_name,
        run_time(as_of),
    )


def stamped_updates(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the cleaned encounter updates with the run timestamp, before deduplication."""
    return add_run_timestamp(
        cleaning.clean_encounters(Extracts(spark, folder).encounter_updates()),
        SILVER,
        run_time(as_of),
    )


def clinic_encounters_as_silver(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows that the clinic files would add to the encounter fact, in its schema."""
    parsed_df = csv_text.parse_files(
        Extracts(spark, folder).encounter_files(), ENCOUNTERS
    )
    return silver.encounters_fact(
        csv_text.extract_records(parsed_df, ENCOUNTERS), run_time(as_of)
    )


def complete_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient records that have all required fields."""
    return cleaning.filter_complete_rows(
        Extracts(spark, folder).bronze(PATIENTS), PATIENTS
    )


def time_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Group encounter start times by format (digits masked as 9) and count the parseable values in each."""
    start_times_df = (
        Extracts(spark, folder)
        .cells(ENCOUNTERS)
        .withColumn("time", to_time(F.col("start")))
    )
    return start_times_df.groupBy(
        F.regexp_replace("start", "[0-9]", "9").alias("shape")
    ).agg(
        _row_count(),
        F.count("time").alias("readable_count"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )


def amount_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Group transaction amounts by format, then count and sum the numeric values in each."""
    amounts_df = (
        Extracts(spark, folder)
        .cells(TRANSACTIONS)
        .withColumn("value", to_amount(F.col("amount")))
    )
    return amounts_df.groupBy(
        F.regexp_replace("amount", "[0-9]+", "9").alias("shape")
    ).agg(
        _row_count(),
        F.count_if(is_number(F.col("amount"))).alias("number_count"),
        total("value").alias("total_amount"),
    )


def labelled_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Count encounters by payer and class, filling nulls with default labels."""
    payer_id = cleaning.fill_null("payer_id", cleaning.UNASSIGNED)
    encounter_type = cleaning.fill_null("encounter_type", cleaning.UNKNOWN)
    return (
        Extracts(spark, folder)
        .bronze(ENCOUNTERS)
        .groupBy(payer_id, encounter_type)
        .agg(_row_count())
    )


def gender_codes(spark: SparkSession, folder: str) -> DataFrame:
    """List the gender codes in the next patient extract and the label each maps to."""
    codes_df = (
        Extracts(spark, folder)
        .bronze(NEXT_PATIENTS)
        .groupBy(F.col("gender").alias("code"))
        .agg(_row_count())
    )
    return codes_df.withColumn("gender", recode(F.col("code"), cleaning.GENDERS))


def name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw first or last name with the title-cased form used in the patient dimension."""
    names_df = (
        Extracts(spark, folder)
        .cells(PATIENTS)
        .select(F.explode(F.array("first", "last")).alias("delivered"))
    )
    return (
        names_df.dropna()
        .groupBy("delivered")
        .agg(_row_count())
        .withColumn("name", title_case(F.col("delivered")))
    )


def posting_types(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw and uppercased transaction types. Whitespace is not trimmed, so padded values stay distinct."""
    types_df = (
        Extracts(spark, folder).bronze(TRANSACTIONS).groupBy("type").agg(_row_count())
    )
    return types_df.withColumn("transaction_type", F.upper("type"))


def unlinked_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions with a null ``claim_id`` or ``patient_id``."""
    return _find_violations(
        Extracts(spark, folder).bronze(TRANSACTIONS),
        "transaction_id",
        Field("claim_id"),
        Field("patient_id"),
    )


def negative_update_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find encounter updates with a negative cost or coverage."""
    amount_fields = [Field(name, "double", minimum=0) for name in ENCOUNTERS.amounts]
    violations_df = _find_violations(
        cleaning.clean_encounters(Extracts(spark, folder).encounter_updates()),
        "encounter_id",
        *amount_fields
    )
    return violations_df.withColumn(
        "failure_case", F.col("failure_case").cast("double")
    )


def unexpected_encounter_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Find encounters whose class is not in ``ENCOUNTER_CLASSES`` and would be missed by exact-match lookups."""
    encounter_type_field = Field(
        "encounter_type", nullable=True, allowed=ENCOUNTER_CLASSES
    )
    return _find_violations(
        Extracts(spark, folder).bronze(ENCOUNTERS), "encounter_id", encounter_type_field
    )


def malformed_birthdates(spark: SparkSession, folder: str) -> DataFrame:
    """Find birthdates in the next patient extract that are not in ``YYYY-MM-DD`` format."""
    birthdate_field = Field(
        "date_of_birth", nullable=True, pattern=r"\d{4}-\d{2}-\d{2}"
    )
    return _find_violations(
        Extracts(spark, folder).bronze(NEXT_PATIENTS), "patient_id", birthdate_field
    )
