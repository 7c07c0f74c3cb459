"""Repairs for publishing tables that would otherwise fail contract validation."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.ranking import max_per_key
from claimlake.operators.repeats import split_duplicate_candidates
from claimlake.operators.skew import join_dimension
from claimlake.plans.bronze import read_bronze
from claimlake.plans.layer import LayerRun, read_or_empty
from claimlake.plans.silver import (
    MAX_AGE,
    PATIENTS_CONTRACT,
    PATIENTS_DIM,
    STANDARD_GENDERS,
    TRANSACTIONS_CONTRACT,
    transactions_fact,
)
from claimlake.runtime.scratch import materialize
from claimlake.runtime.session import run_concurrently
from claimlake.sources.catalog import TRANSACTIONS, Source
from claimlake.sources.warehouse import QUARANTINE, SILVER, Warehouse
from claimlake.validation.publish import PublishResult, publish

# Keep the latest version of a transaction. The other columns are tie-breakers for deterministic results.
_POSTING_PRECEDENCE = (
    "transaction_date",
    "transaction_amount",
    "claim_id",
    "procedure_code",
    "transaction_type",
    "silver_processing_timestamp",
)


def deduplicate_transactions(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Build the transaction fact from bronze rows, deduplicated by id, with a ``source_rows`` count per id.

    Duplicate candidates are split off before type conversion, and only those rows are shuffled.
    """
    candidates_df, unique_df = (
        transactions_fact(df, as_of)
        for df in split_duplicate_candidates(transactions, "transaction_id")
    )
    latest_df = max_per_key(
        candidates_df,
        ["transaction_id"],
        _POSTING_PRECEDENCE,
        F.count("*").alias("source_rows"),
    )
    return unique_df.withColumn("source_rows", F.lit(1)).unionByName(latest_df)


def flag_invalid_patients(patients: DataFrame) -> DataFrame:
    """Return the distinct patient dimension rows with a rejection ``reason``, which is null for valid rows."""
    distinct_df = materialize(patients.distinct())
    conflicting_ids_df = distinct_df.groupBy("patient_id").count().filter("count > 1")
    reason = (
        F.when(F.col("date_of_birth").isNull(), "birthdate")
        .when(~F.col("age").between(0, MAX_AGE), "age")
        .when(~F.col("gender").isin(*STANDARD_GENDERS), "gender")
        .when(F.col("count").isNotNull(), "conflict")
    )
    return join_dimension(distinct_df, conflicting_ids_df, "patient_id").select(
        *patients.columns, reason.alias("reason")
    )


def publish_resolved_transactions(
    read: Callable[[Source], DataFrame], target: Warehouse, as_of: datetime
) -> PublishResult:
    """Publish the transaction fact deduplicated by id. ``read`` returns a source with its bronze schema."""
    table = target.table(SILVER, TRANSACTIONS_CONTRACT.table)
    return publish(
        deduplicate_transactions(read(TRANSACTIONS), as_of),
        table,
        TRANSACTIONS_CONTRACT,
    )


def publish_valid_patients(patients: DataFrame, target: Warehouse) -> PublishResult:
    """Publish the valid rows of the patient dimension and quarantine the rest."""
    flagged_df = flag_invalid_patients(patients)
    quarantine = target.table(QUARANTINE, PATIENTS_CONTRACT.table)
    # Write the quarantine table first so that rejected rows are not lost if the job fails between the writes.
    quarantine.publish(quarantine.draft(flagged_df.dropna(subset="reason")))
    valid_df = flagged_df.filter(F.col("reason").isNull()).drop("reason")
    return publish(
        valid_df, target.table(SILVER, PATIENTS_CONTRACT.table), PATIENTS_CONTRACT
    )


def read_quarantined_patients(warehouse: Warehouse) -> DataFrame:
    """Read the patient rows quarantined by the last repair, each with its rejection ``reason``."""
    schema = PATIENTS_CONTRACT.schema.add("reason", "string")
    return read_or_empty(warehouse, QUARANTINE, PATIENTS_CONTRACT.table, schema)


REPAIRS = {
    "patients": lambda read, target, as_of: publish_valid_patients(
        PATIENTS_DIM.build(read, as_of), target
    ),
    "transactions": publish_resolved_transactions,
}


def repair_silver(
    warehouse: Warehouse, as_of: datetime, names: Iterable[str] = tuple(REPAIRS)
) -> LayerRun:
    """Rebuild the named silver tables from stored bronze, apply their repairs and publish them."""

    def repair_table(name: str) -> PublishResult:
        return REPAIRS[name](partial(read_bronze, warehouse), warehouse, as_of)

    return LayerRun(
        SILVER,
        warehouse,
        tuple(run_concurrently(warehouse.spark, repair_table, sorted(set(names)))),
    )
