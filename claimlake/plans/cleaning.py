"""Cleaning rules shared by the silver layer, reports and streaming jobs.

Each function takes a DataFrame in the bronze schema and preserves all its columns. Column pruning
means Spark reads and casts only those that the caller uses.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import to_amount, to_time
from claimlake.functions.evaluation import evaluate_once
from claimlake.functions.money import total
from claimlake.functions.text import recode, title_case
from claimlake.functions.times import instant, stay_days
from claimlake.operators.intervals import Intervals
from claimlake.operators.ranking import max_per_key
from claimlake.sources.catalog import (
    CLAIMS,
    ENCOUNTERS,
    PATIENTS,
    PAYERS,
    TRANSACTIONS,
    Source,
)

# Default labels for null values, and the mapping from gender codes to labels.
UNKNOWN = "Unknown"
UNASSIGNED = "UNASSIGNED"
SELF_PAY = "Self-Pay / Unspecified"
GENDERS = {"M": "Male", "F": "Female", "O": "Other"}

CHARGE = "CHARGE"


def fill_null(column: str, default: str) -> Column:
    """Replace nulls in a column with a default label."""
    return F.coalesce(column, F.lit(default)).alias(column)


def drop_reason(source: Source) -> Column:
    """Return the reason cleaning drops a bronze row, such as ``missing_id``, or null if the row is kept."""
    reasons = [
        F.when(F.col(source.bronze_name(name)).isNull(), f"missing_{name}")
        for name in source.required
    ]
    if source.event_time:
        is_unparseable = to_time(F.col(source.bronze_name(source.event_time))).isNull()
        reasons.append(F.when(is_unparseable, f"unreadable_{source.event_time}"))
    return F.coalesce(*reasons)


def filter_complete_rows(df: DataFrame, source: Source) -> DataFrame:
    """Drop rows with a null in any of the source's required columns."""
    return df.dropna(subset=[source.bronze_name(name) for name in source.required])


def _filter_and_cast(df: DataFrame, source: Source) -> DataFrame:
    """Drop rows that have a ``drop_reason`` and cast whichever timestamp and amount columns are present."""
    df = filter_complete_rows(df, source)
    parsers = {source.bronze_name(name): to_time for name in source.times}
    parsers |= {source.bronze_name(name): to_amount for name in source.amounts}
    parsed_cols = {
        name: parse(F.col(name))
        for name, parse in parsers.items()
        if name in df.columns
    }
    if source.event_time:
        event_time = source.bronze_name(source.event_time)
        df = df.withColumn(
            event_time, evaluate_once(parsed_cols.pop(event_time))
        ).dropna(subset=event_time)
    return df.withColumns(parsed_cols)


def clean_patients(patients: DataFrame) -> DataFrame:
    """Normalize names and genders. An unparseable birthdate becomes null, for contract validation to catch."""
    return _filter_and_cast(patients, PATIENTS).withColumns(
        {
            "first_name": title_case(F.col("first_name")),
            "last_name": title_case(F.col("last_name")),
            "gender": F.coalesce(recode(F.col("gender"), GENDERS), F.lit(UNKNOWN)),
        }
    )


def clean_payers(payers: DataFrame) -> DataFrame:
    """Keep payers that have both an id and a name."""
    return _filter_and_cast(payers, PAYERS)


def clean_encounters(encounters: DataFrame) -> DataFrame:
    """Keep encounters with a valid date and a patient id, normalize their type and add the length of stay."""
    return _filter_and_cast(encounters, ENCOUNTERS).withColumns(
        {
            "encounter_type": F.upper(fill_null("encounter_type", UNKNOWN)),
            "length_of_stay_days": stay_days(
                F.col("encounter_date"), F.col("discharge_date")
            ),
        }
    )


def clean_claims(claims: DataFrame) -> DataFrame:
    """Keep claims with a valid date and a patient id."""
    return _filter_and_cast(claims, CLAIMS)


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a valid date and a claim id, and normalize their type."""
    return _filter_and_cast(transactions, TRANSACTIONS).withColumn(
        "transaction_type", F.upper("type")
    )


def filter_procedure_charges(transactions: DataFrame) -> DataFrame:
    """Filter cleaned transactions to charges that have a procedure code."""
    return transactions.filter(
        (F.col("transaction_type") == CHARGE) & F.col("procedure_code").isNotNull()
    )


def to_stay_intervals(encounters: DataFrame, as_of: datetime) -> Intervals:
    """Convert cleaned encounters to time intervals. Those without a discharge date end at ``as_of``."""
    return Intervals(
        encounters,
        F.col("encounter_date"),
        F.coalesce("discharge_date", instant(as_of)),
    )


def latest_encounters(encounters: DataFrame) -> DataFrame:
    """Return each patient's latest encounter and its payer, considering all bronze rows.

    An encounter with a missing or unparseable start time ranks later than any dated one. Ties are
    broken by the greatest encounter id, then payer id, so the result does not depend on row order.
    """
    parsed = encounters.dropna(subset="patient_id").withColumn(
        "encounter_date", to_time(F.col("encounter_date"))
    )
    flagged = parsed.withColumn("undated", F.col("encounter_date").isNull())
    latest = max_per_key(
        flagged,
        ["patient_id"],
        ["undated", "encounter_date", "encounter_id", "payer_id"],
    )
    return latest.select("patient_id", "encounter_id", "encounter_date", "payer_id")


# Maps each claim total to the transaction column that is summed to produce it.
CLAIM_TOTALS = {
    "total_billed_amount": "transaction_amount",
    "total_paid_amount": "payments",
    "patient_responsibility_amount": "outstanding",
}


def claim_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate bronze transactions per claim, including those that cleaning would drop."""
    amounts = [
        to_amount(F.col(column)).alias(name) for name, column in CLAIM_TOTALS.items()
    ]
    return (
        transactions.dropna(subset="claim_id")
        .select("claim_id", *amounts)
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("transaction_count"),
            *(total(name).alias(name) for name in CLAIM_TOTALS),
        )
    )
