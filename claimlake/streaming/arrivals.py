"""Streaming ingestion of files from a landing folder into the bronze schema."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from claimlake.functions.cells import nullify_missing
from claimlake.sources import csv_files
from claimlake.sources.catalog import Source, string_schema

FILE_FORMATS = ("csv", "parquet")

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Inbox:
    """A landing folder for incoming files, with one subfolder per source table.

    CSV files must have the source's standard columns or, if ``headers_like`` points to a sample
    delivery folder, the header of the sample file. Bronze ingestion splits CSV files larger than
    ``split_above`` bytes across tasks. Other jobs load each CSV file in a single task, so use
    Parquet if files exceed a few hundred megabytes. For those jobs, paths must not contain glob
    characters such as ``*`` or ``[``, or Spark reads the other files in the batch twice.
    """

    folder: str
    file_format: str = "csv"
    files_per_batch: int | None = None
    headers_like: str | None = None
    split_above: int = csv_files.SPLIT_ABOVE_BYTES


def read_arrivals(spark: SparkSession, inbox: Inbox, source: Source) -> DataFrame:
    """Stream a source's incoming files in the bronze schema, with each file's base name as ``source_file``.

    A stream has a fixed schema, so a CSV file with different columns fails it rather than misaligning values.
    """
    reader = _create_stream_reader(spark, inbox)
    folder = f"{inbox.folder}/{source.name}"
    if inbox.file_format == "csv":
        records_df = csv_files.read_csv_per_file(
            reader, folder, _resolve_header(spark, inbox, source), F.lit(True)
        )
    else:
        raw_df = reader.load(folder, inbox.file_format, string_schema(source.columns))
        records_df = raw_df.withColumn(
            csv_files.FILE_NAME, F.col("_metadata.file_name")
        )
    return _to_bronze_schema(records_df, source)


def watch_csv(
    spark: SparkSession, inbox: Inbox, source: Source
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream of incoming CSV paths and a function that reads a micro-batch of them like ``read_arrivals``.

    The function splits large files across tasks, which takes more passes than a streaming query
    plan supports. It collects only the batch's paths, which Spark has already listed.
    """
    header = _resolve_header(spark, inbox, source)

    def read_batch(batch_df: DataFrame) -> DataFrame:
        # Deduplicate paths: if one contains a glob character, Spark lists the batch's other files twice.
        paths = sorted(
            {_WILDCARD.sub(r"\\\g<0>", file.path) for file in batch_df.collect()}
        )
        return _to_bronze_schema(
            csv_files.read_raw_csv(spark, paths, header, inbox.split_above), source
        )

    files_df = _create_stream_reader(spark, inbox).load(
        f"{inbox.folder}/{source.name}", "binaryFile", _FILE_SCHEMA
    )
    return files_df.select("path"), read_batch


def _create_stream_reader(spark: SparkSession, inbox: Inbox) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", inbox.files_per_batch)
        if inbox.files_per_batch
        else reader
    )


def _resolve_header(spark: SparkSession, inbox: Inbox, source: Source) -> list[str]:
    sample_path = inbox.headers_like and f"{inbox.headers_like}/{source.file_name}"
    return (
        csv_files.read_header(spark, sample_path)
        if sample_path
        else list(source.columns)
    )


def _to_bronze_schema(records_df: DataFrame, source: Source) -> DataFrame:
    records_df = csv_files.normalize_headers(records_df)
    source.check_header(records_df.columns)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in source.columns
        if name not in records_df.columns
    }
    aligned_df = records_df.withColumns(missing_columns).select(
        *source.columns, F.col(csv_files.FILE_NAME).alias("source_file")
    )
    return nullify_missing(source.rename(aligned_df), source.bronze_columns)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task; partial aggregation reduces them
    before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
