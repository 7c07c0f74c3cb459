"""Data quality reports to review before loading a folder of Parquet extracts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.times import run_time
from claimlake.operators.frames import union_all
from claimlake.plans import gold, silver
from claimlake.plans.cleaned import CleanedExtracts
from claimlake.plans.cleaning import drop_reason
from claimlake.quality import integrity, profiling
from claimlake.quality.profiling import report_per_source
from claimlake.quality.reconciliation import reconcile
from claimlake.runtime.scratch import materialize
from claimlake.runtime.session import run_concurrently
from claimlake.sources import csv_text
from claimlake.sources.catalog import (
    ENCOUNTERS,
    FOREIGN_KEYS,
    NEXT_PATIENTS,
    PATIENTS,
    SOURCES,
    Source,
)
from claimlake.sources.extracts import Extracts
from claimlake.validation.checks import find_failure_cases, build_rule_report
from claimlake.validation.publish import MAX_FAILURE_CASES, log_failure_cases


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the null count, distinct count and value lengths of every source column."""
    extracts = Extracts(spark, folder)
    return report_per_source(
        spark, lambda source: profiling.column_statistics(extracts.cells(source))
    )


def head_tail(spark: SparkSession, folder: str, count: int = 2) -> DataFrame:
    """Preview the first and last rows of each source table, ordered by id."""
    extracts = Extracts(spark, folder)
    return report_per_source(
        spark,
        lambda source: profiling.preview_head_tail(
            extracts.raw(source), source.key, count
        ),
    )


def conversion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unparseable timestamps and amounts that would silently become null or 0."""
    extracts = Extracts(spark, folder)
    typed_sources = [source for source in SOURCES if source.times or source.amounts]
    return report_per_source(
        spark,
        lambda source: profiling.count_conversion_losses(
            extracts.cells(source), source
        ),
        typed_sources,
    )


def repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids in each source table, distinguishing exact duplicates from conflicting versions."""
    extracts = Extracts(spark, folder)
    return report_per_source(
        spark,
        lambda source: integrity.find_duplicate_keys(
            extracts.cells(source), source.key
        ),
    )


def silver_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that silver would keep or drop, broken down by drop reason."""

    def count_outcomes(source: Source) -> DataFrame:
        outcome = F.coalesce(drop_reason(source), F.lit("kept")).alias("outcome")
        return (
            Extracts(spark, folder)
            .bronze(source)
            .groupBy(outcome)
            .agg(F.count("*").alias("row_count"))
        )

    return report_per_source(spark, count_outcomes)


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned foreign keys in the source tables."""
    extracts = Extracts(spark, folder)
    return union_all(
        integrity.count_foreign_key_violations(
            extracts.cells(child), column, extracts.cells(parent), parent.key
        ).select(
            F.lit(child.name).alias("child_table"),
            F.lit(column).alias("child_column"),
            "*",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def patients_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patients added, removed or changed between the current extract and the next."""
    extracts = Extracts(spark, folder)
    changes_df = integrity.diff_snapshots(
        extracts.cells(PATIENTS), extracts.cells(NEXT_PATIENTS), PATIENTS.key
    )
    return PATIENTS.rename(changes_df)


def clinic_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load status, row count and column count of each clinic CSV file."""
    return csv_text.audit_files(
        csv_text.parse_files(Extracts(spark, folder).encounter_files(), ENCOUNTERS)
    )


def clinic_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing and extra columns in each clinic CSV file, relative to the declared schema."""
    parsed_df = csv_text.parse_files(
        Extracts(spark, folder).encounter_files(), ENCOUNTERS
    )
    return csv_text.detect_header_drift(parsed_df, ENCOUNTERS)


def silver_contract_report(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Count the rows that violate each rule of the five silver contracts."""
    build = CleanedExtracts(spark, folder, run_time(as_of)).silver
    return union_all(
        run_concurrently(
            spark,
            lambda table: build_rule_report(build(table), table.contract),
            silver.TABLES,
        )
    )


def gold_contract_report(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Count the rows that violate each rule of the five gold contracts."""
    as_of = run_time(as_of)
    read = CleanedExtracts(spark, folder, as_of).mart_inputs().__getitem__
    return union_all(
        run_concurrently(
            spark,
            lambda mart: build_rule_report(mart.build(read, as_of), mart.contract),
            gold.MARTS,
        )
    )


def layer_reconciliation(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Reconcile the totals each table would hold, to detect amounts lost or double-counted between layers."""
    as_of = run_time(as_of)
    extracts = CleanedExtracts(spark, folder, as_of)
    inputs = extracts.mart_inputs()
    builders = {
        source.bronze_table: partial(extracts.bronze, source) for source in SOURCES
    }
    builders |= {table.name: partial(inputs.__getitem__, table) for table in inputs}
    builders |= {
        mart.name: partial(mart.build, inputs.__getitem__, as_of) for mart in gold.MARTS
    }
    return reconcile(spark, lambda _, name: builders[name]())


def failure_report(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return every contract violation in the next patient extract, with its rule and offending value."""
    patients_df = materialize(
        CleanedExtracts(spark, folder, run_time(as_of)).patients_dim(NEXT_PATIENTS)
    )
    violations_df = find_failure_cases(patients_df, silver.PATIENTS_CONTRACT)
    log_failure_cases(silver.PATIENTS_DIM.name, violations_df.take(MAX_FAILURE_CASES))
    return violations_df
