"""Build individual tables and run jobs directly on a folder of Parquet extracts, without loading bronze first.

Jobs that write output use the warehouse at ``target``, or scratch space if none is given.
A silver table or mart is published only if it satisfies its contract, but its rows are returned
either way, and downstream queries in this module receive all silver rows, valid or not.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.text import prefix_key
from claimlake.functions.times import run_time
from claimlake.operators.frames import summary_frame
from claimlake.operators.skew import hot_keys_from_counts
from claimlake.plans import bronze, cleaning, gold, refresh, repairs, silver
from claimlake.plans.cleaned import CleanedExtracts
from claimlake.plans.corrections import CorrectedEncounters
from claimlake.plans.history import PatientHistory
from claimlake.runtime.scratch import materialize
from claimlake.runtime.session import run_concurrently
from claimlake.runtime.sizes import fits_single_task
from claimlake.sources.catalog import (
    CLAIMS,
    ENCOUNTERS,
    NEXT_PATIENTS,
    PATIENTS,
    TRANSACTIONS,
)
from claimlake.sources.extracts import Extracts
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.sources.warehouse import BRONZE, GOLD, SILVER
from claimlake.validation.publish import publish

log = logging.getLogger(__name__)


def _publish_silver(
    table: silver.SilverTable,
    spark: SparkSession,
    folder: str,
    as_of: datetime,
    target: str | None,
) -> DataFrame:
    df = CleanedExtracts(spark, folder, as_of).silver(table)
    return publish(
        df, ParquetWarehouse.at(spark, target).table(SILVER, table.name), table.contract
    ).rows


def _publish_gold(
    mart: gold.Mart,
    spark: SparkSession,
    folder: str,
    as_of: datetime,
    target: str | None,
) -> DataFrame:
    df = mart.build(CleanedExtracts(spark, folder, as_of).silver, as_of)
    return mart.in_order(
        publish(
            df, ParquetWarehouse.at(spark, target).table(GOLD, mart.name), mart.contract
        ).rows
    )


def _layout_folder(spark: SparkSession, target: str | None) -> str:
    return f"{ParquetWarehouse.at(spark, target).root}/layouts"


def silver_patients_dim(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the patient dimension: cleaned names, age, normalized gender and the latest encounter's payer."""
    return _publish_silver(silver.PATIENTS_DIM, spark, folder, run_time(as_of), target)


def silver_payers_dim(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the payer dimension: every payer that has an id and a name."""
    return _publish_silver(silver.PAYERS_DIM, spark, folder, run_time(as_of), target)


def silver_encounters_fact(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the encounter fact: typed encounters with length of stay, cost and coverage."""
    return _publish_silver(
        silver.ENCOUNTERS_FACT, spark, folder, run_time(as_of), target
    )


def silver_claims_fact(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the claim fact: billed, paid and outstanding totals from each claim's transactions."""
    return _publish_silver(silver.CLAIMS_FACT, spark, folder, run_time(as_of), target)


def silver_claims_transactions_fact(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the transaction fact: typed transactions with amount, procedure code and transaction type."""
    return _publish_silver(
        silver.TRANSACTIONS_FACT, spark, folder, run_time(as_of), target
    )


def gold_patient_monthly_summary(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Aggregate claim count and billed and paid amounts by patient and month."""
    return _publish_gold(gold.MONTHLY_SUMMARY, spark, folder, run_time(as_of), target)


def gold_payer_performance(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Aggregate billed and paid amounts by payer, attributing claims to each patient's latest payer."""
    return _publish_gold(gold.PAYER_PERFORMANCE, spark, folder, run_time(as_of), target)


def gold_encounter_summary(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return each encounter with the billed total of the patient's claims that start during the stay."""
    return _publish_gold(gold.ENCOUNTER_SUMMARY, spark, folder, run_time(as_of), target)


def gold_procedure_analysis(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rank procedure codes by the total amount charged."""
    return _publish_gold(
        gold.PROCEDURE_ANALYSIS, spark, folder, run_time(as_of), target
    )


def gold_provider_activity_summary(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rank providers by billed cost, with their patient and encounter counts."""
    return _publish_gold(gold.PROVIDER_ACTIVITY, spark, folder, run_time(as_of), target)


def silver_load(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the extracts into bronze, run the silver layer and return the load audit for each table."""
    as_of = run_time(as_of)
    extracts = Extracts(spark, folder)
    warehouse = ParquetWarehouse.at(spark, target)
    bronze.load_extracts(extracts, warehouse, as_of)
    return silver.load_silver(warehouse, warehouse, as_of).audit().drop("layer")


def gold_load(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the gold layer on all silver rows, including invalid ones, and return the load audit for each mart."""
    as_of = run_time(as_of)
    build_silver = CleanedExtracts(spark, folder, as_of).silver
    staging = ParquetWarehouse.at(spark, None)
    run_concurrently(
        spark,
        lambda table: staging.table(SILVER, table.name).replace(build_silver(table)),
        gold.INPUTS,
    )
    return (
        gold.load_gold(staging, ParquetWarehouse.at(spark, target), as_of)
        .audit()
        .drop("layer")
    )


def refresh_from_extracts(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run all three layers on the extracts and return the load audit for all fifteen tables."""
    as_of = run_time(as_of)
    warehouse = ParquetWarehouse.at(spark, target)
    bronze_run = bronze.load_extracts(Extracts(spark, folder), warehouse, as_of)
    return refresh.build_load_audit(
        [bronze_run, *refresh.refresh(None, warehouse, as_of, (SILVER, GOLD))]
    )


def bronze_claims(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the claims extract into bronze and return the stored table."""
    warehouse = ParquetWarehouse.at(spark, target)
    bronze.load_extracts(
        Extracts(spark, folder), warehouse, run_time(as_of), (CLAIMS,)
    ).raise_errors()
    return bronze.read_bronze(warehouse, CLAIMS)


def bronze_patients_renewed(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the current patient extract into bronze, then overwrite it with the next one unless that is empty."""
    extracts = Extracts(spark, folder)
    warehouse = ParquetWarehouse.at(spark, target)
    for source in (PATIENTS, NEXT_PATIENTS):
        df = bronze.add_lineage(
            extracts.bronze(source), source.file_name, run_time(as_of)
        )
        publish(df, warehouse.table(BRONZE, PATIENTS.bronze_table))
    return bronze.read_bronze(warehouse, PATIENTS)


def all_reported_encounters(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Combine the encounters from the extract and the clinic files into one new table."""
    clinic_df = clinic_encounters(spark, folder, target)
    table = ParquetWarehouse.at(spark, target).table(BRONZE, "bronze_all_encounters")
    table.create_empty(clinic_df.schema)
    table.append(Extracts(spark, folder).bronze(ENCOUNTERS))
    table.append(clinic_df)
    return table.read()


def charge_ledger(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the charges underlying the procedure mart to a new table for drill-down."""
    as_of = run_time(as_of)
    table = ParquetWarehouse.at(spark, target).table(SILVER, "charge_ledger")
    table.create(
        cleaning.filter_procedure_charges(
            CleanedExtracts(spark, folder, as_of).silver(silver.TRANSACTIONS_FACT)
        )
    )
    return table.read()


def validated_publish(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish the current and then the next patient extract to one table, and report its state after each run."""
    extracts = CleanedExtracts(spark, folder, run_time(as_of))
    table = ParquetWarehouse.at(spark, target).table(SILVER, silver.PATIENTS_DIM.name)
    runs = []
    for run_number, source in enumerate((PATIENTS, NEXT_PATIENTS), start=1):
        patients = extracts.patients_dim(source)
        outcome = publish(
            patients,
            table,
            silver.PATIENTS_CONTRACT,
            built_from={"run": str(run_number)},
        )
        stored_count = table.read().count() if table.exists() else 0
        runs.append(
            (
                run_number,
                outcome.status,
                outcome.built_rows,
                stored_count,
                table.built_from().get("run"),
            )
        )
    return summary_frame(
        spark,
        runs,
        "run_no int, status string, built_rows bigint, stored_rows bigint, stored_run int",
    )


def patients_quarantine(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish the valid rows of the next patient extract and quarantine the rest with a reason."""
    patients = CleanedExtracts(spark, folder, run_time(as_of)).patients_dim(
        NEXT_PATIENTS
    )
    warehouse = ParquetWarehouse.at(spark, target)
    valid_patients = repairs.publish_valid_patients(patients, warehouse).rows
    return valid_patients.unionByName(
        repairs.read_quarantined_patients(warehouse), allowMissingColumns=True
    )


def patients_dim_history(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
    next_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Record the valid rows of the current and then the next patient extract, and return the SCD Type 2 history."""
    as_of = run_time(as_of)
    extracts = CleanedExtracts(spark, folder, as_of)
    history = PatientHistory(ParquetWarehouse.at(spark, target))
    for source, snapshot_time in (
        (PATIENTS, as_of),
        (NEXT_PATIENTS, as_of + next_after),
    ):
        flagged = repairs.flag_invalid_patients(extracts.patients_dim(source))
        history.record(
            flagged.filter("reason IS NULL"),
            flagged.dropna(subset="reason"),
            snapshot_time,
        )
    return history.table.read()


def transactions_dedupe(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish the transaction fact with resent and corrected transactions deduplicated to one row per id."""
    read_bronze = Extracts(spark, folder).bronze
    warehouse = ParquetWarehouse.at(spark, target)
    return repairs.publish_resolved_transactions(
        read_bronze, warehouse, run_time(as_of)
    ).rows


def encounters_upsert(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the encounter fact, then upsert later corrections and new encounters into it."""
    as_of = run_time(as_of)
    extracts = Extracts(spark, folder)
    encounters = CorrectedEncounters(ParquetWarehouse.at(spark, target))
    encounters.start_from(silver.ENCOUNTERS_FACT.build(extracts.bronze, as_of))
    encounters.merge(extracts.encounter_updates(), as_of)
    return encounters.read()


def monthly_partition_refresh(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the monthly provider mart, then apply corrections by rewriting only the affected partitions."""
    as_of = run_time(as_of)
    extracts = Extracts(spark, folder)
    encounters = CorrectedEncounters(ParquetWarehouse.at(spark, target))
    encounters.start_from(silver.ENCOUNTERS_FACT.build(extracts.bronze, as_of))
    encounters.refresh_mart()
    encounters.merge(extracts.encounter_updates(), as_of)
    rewritten_months = encounters.refresh_mart()
    return encounters.mart.read().withColumn(
        "rewritten", F.col("year_month").isin(rewritten_months)
    )


def scaled_encounter_keys(spark: SparkSession, folder: str, copy: int = 1) -> DataFrame:
    """Return each encounter's keys in the given dataset copy, to trace load test rows back to their source."""
    encounters = cleaning.clean_encounters(Extracts(spark, folder).bronze(ENCOUNTERS))
    scaled_keys = [
        prefix_key(F.lit(copy), F.col(key)).alias(f"scaled_{key}")
        for key in ("encounter_id", "patient_id", "payer_id")
    ]
    return encounters.select("encounter_id", *scaled_keys)


def clinic_encounters(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest all clinic CSV files as one table of strings in the bronze schema, quarantining files that fail."""
    csv_files = Extracts(spark, folder).encounter_files()
    return bronze.ingest_small_files(
        csv_files, ENCOUNTERS, ParquetWarehouse.at(spark, target)
    )


def latest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's latest encounter and its payer."""
    return cleaning.latest_encounters(Extracts(spark, folder).bronze(ENCOUNTERS))
