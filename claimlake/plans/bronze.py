"""Bronze layer: source CSV files loaded as string-typed tables, with standardized column names and lineage."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from claimlake.functions.cells import quoted
from claimlake.functions.times import to_utc, instant
from claimlake.operators.frames import union_all
from claimlake.plans.layer import LayerRun, Step, read_or_empty, run_layer
from claimlake.runtime import files
from claimlake.runtime.scratch import materialize
from claimlake.sources.catalog import SOURCES, Source, string_schema
from claimlake.sources.csv_files import SPLIT_ABOVE_BYTES, normalize_headers, read_csv
from claimlake.sources.csv_text import extract_records, parse_files
from claimlake.sources.extracts import Extracts
from claimlake.sources.warehouse import BRONZE, QUARANTINE, Warehouse
from claimlake.validation.publish import LOADED, PublishResult

log = logging.getLogger(__name__)

# Lineage columns added to every bronze table, and the loader name written to loaded_by.
LINEAGE = StructType(
    [
        StructField("snapshot_date", TimestampType()),
        StructField("execution_timestamp", TimestampType()),
        StructField("source_file", StringType()),
        StructField("loaded_by", StringType()),
    ]
)
LOADER_NAME = "bronze_layer_script"


def add_lineage(df: DataFrame, source_file: Column | str, as_of: datetime) -> DataFrame:
    """Add the lineage columns: snapshot date, execution timestamp (to the second), source file and loader name."""
    execution_timestamp = to_utc(as_of).replace(microsecond=0)
    snapshot_date = execution_timestamp.replace(hour=0, minute=0, second=0)
    values = (
        instant(snapshot_date),
        instant(execution_timestamp),
        F.lit(source_file),
        F.lit(LOADER_NAME),
    )
    return df.withColumns(dict(zip(LINEAGE.names, values)))


def read_source(
    spark: SparkSession, folder: str, source: Source, as_of: datetime, split_above: int
) -> DataFrame:
    """Read one source file with bronze column names and lineage. Undeclared columns pass through."""
    raw_df = normalize_headers(
        read_csv(spark, f"{folder}/{source.file_name}", split_above)
    )
    return add_lineage(source.rename(raw_df), source.file_name, as_of)


def load_bronze(
    folder: str,
    warehouse: Warehouse,
    as_of: datetime,
    sources: tuple[Source, ...] = SOURCES,
    resume: bool = False,
    split_above: int = SPLIT_ABOVE_BYTES,
) -> LayerRun:
    """Overwrite the bronze tables from the ``<table>.csv`` files or directories in ``folder``.

    Nothing is written if any source file is missing. An unreadable file fails only its own table,
    and an empty file leaves its table unchanged.
    """
    spark = warehouse.spark
    if missing_files := [
        source.file_name
        for source in sources
        if not files.exists(spark, f"{folder}/{source.file_name}")
    ]:
        raise FileNotFoundError(
            f"The delivery in {folder} lacks {', '.join(missing_files)}"
        )

    def build_step(source: Source) -> Step:
        input_signatures = {
            source.file_name: files.file_signature(
                spark, f"{folder}/{source.file_name}"
            )
        }
        return Step(
            source.bronze_table,
            partial(read_source, spark, folder, source, as_of, split_above),
            input_signatures,
        )

    return run_layer(BRONZE, map(build_step, sources), warehouse, as_of, resume)


def load_extracts(
    extracts: Extracts,
    warehouse: Warehouse,
    as_of: datetime,
    sources: tuple[Source, ...] = SOURCES,
) -> LayerRun:
    """Overwrite the bronze tables from extracts landed as Parquet rather than CSV."""

    def build_step(source: Source) -> Step:
        input_signatures = {
            source.file_name: files.file_signature(
                warehouse.spark, extracts.path(source.name)
            )
        }
        return Step(
            source.bronze_table,
            lambda: add_lineage(extracts.bronze(source), source.file_name, as_of),
            input_signatures,
        )

    return run_layer(BRONZE, map(build_step, sources), warehouse, as_of)


def read_bronze(warehouse: Warehouse, source: Source) -> DataFrame:
    """Read a bronze table, returning an empty DataFrame if it has never been loaded."""
    schema = StructType([*string_schema(source.bronze_columns), *LINEAGE])
    return read_or_empty(warehouse, BRONZE, source.bronze_table, schema)


def compute_control_totals(run: LayerRun) -> DataFrame:
    """Compute row, column, null and character counts per bronze table in a run, for source reconciliation."""

    def compute_table_totals(result: PublishResult) -> DataFrame:
        table_df = (
            result.rows
            if result.status == LOADED
            else run.warehouse.spark.range(0).drop("id")
        )
        null_counts = [
            F.count_if(F.col(quoted(name)).isNull()) for name in table_df.columns
        ]
        lengths = [
            F.sum(F.length(quoted(name)))
            for name in table_df.columns
            if name not in LINEAGE.names
        ]
        zero = F.lit(0).cast("bigint")
        return table_df.agg(
            F.lit(result.table).alias("table_name"),
            F.lit(result.status).alias("status"),
            F.count("*").alias("row_count"),
            (zero + len(table_df.columns)).alias("column_count"),
            sum(null_counts, zero).alias("null_cells"),
            sum((F.coalesce(length, zero) for length in lengths), zero).alias(
                "text_length"
            ),
        )

    return union_all(map(compute_table_totals, run.outcomes))


def ingest_small_files(
    files_df: DataFrame, source: Source, warehouse: Warehouse
) -> DataFrame:
    """Parse many small files with header drift into a single DataFrame.

    Overwrites the quarantine table ``failed_<source>_files`` with the ID and name of each failed file.
    """
    parsed = materialize(parse_files(files_df, source))
    quarantine_table = warehouse.table(QUARANTINE, f"failed_{source.name}_files")
    failed_files = quarantine_table.draft(
        parsed.filter(F.col("records").isNull()).select("file_id", "file_name")
    )
    quarantine_table.publish(failed_files)
    if failed_count := failed_files.rows.count():
        log.warning(
            "%d files could not be read and gave no rows; %s lists them",
            failed_count,
            quarantine_table.name,
        )
    return extract_records(parsed, source)
