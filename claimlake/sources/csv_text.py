"""Parsing for small CSV files, each stored as a single string with its own header.

Spark's CSV source applies one header to all files and cannot reject files individually. Here each
file is parsed in the task that reads it, with no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import csv_syntax
from claimlake.functions.cells import nullify_missing
from claimlake.functions.evaluation import evaluate_once
from claimlake.functions.text import recode
from claimlake.sources.catalog import Source


def _content_without_bom() -> Column:
    return csv_syntax.strip_byte_order_mark(F.col("content"))


def _spellings() -> Column:
    return F.transform(
        csv_syntax.split_fields(F.col("_first_record")), csv_syntax.unquote
    )


def _with_first_record(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "_first_record", csv_syntax.first_record(_content_without_bom())
    )


def _normalize_column_name(name: Column) -> Column:
    trimmed = F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
    return F.lower(F.replace(trimmed, F.lit(" "), F.lit("_")))


def read_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files in a folder, one row per file, in the schema ``parse_files`` expects."""
    files_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("content"),
    )


def header_spellings(files_df: DataFrame, source: Source) -> DataFrame:
    """Return each distinct raw column name, the bronze name it maps to, and the number of files using it."""
    spellings_df = _with_first_record(files_df).select(
        F.explode(F.array_distinct(_spellings())).alias("spelling")
    )
    bronze_name = recode(_normalize_column_name(F.col("spelling")), source.renames)
    return spellings_df.groupBy("spelling").agg(
        bronze_name.alias("column_name"), F.count("*").alias("file_count")
    )


def parse_files(files_df: DataFrame, source: Source) -> DataFrame:
    """Parse each file's ``content`` into a ``header`` of bronze names and ``records`` of still-quoted fields.

    ``records`` is null for a file that cannot be loaded: one that has no header, ends inside a
    quoted field, or has a record with more fields than its header.
    """
    lines = F.col("_lines")
    header = F.transform(
        F.transform(_spellings(), _normalize_column_name),
        lambda name: recode(name, source.renames),
    )
    max_field_count = F.array_max(
        F.transform(lines, lambda fields: F.array_size(fields))
    )
    is_loadable = (
        max_field_count == F.array_size(F.get(lines, 0))
    ) & ~csv_syntax.has_unclosed_quote(_content_without_bom())
    records = F.when(is_loadable, F.slice(lines, 2, F.array_size(lines)))
    return (
        _with_first_record(files_df)
        .withColumn(
            "_lines",
            F.transform(
                csv_syntax.split_records(_content_without_bom()),
                csv_syntax.split_fields,
            ),
        )
        .select(
            "file_id", "file_name", header.alias("header"), records.alias("records")
        )
    )


def extract_records(parsed_df: DataFrame, source: Source) -> DataFrame:
    """Explode the records of all loadable files into the source's bronze columns, matching columns by name."""
    columns = source.bronze_columns
    field_indices = F.transform(
        F.lit(columns), lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    # Unquoting each column separately would generate a method too large for the JVM to compile.
    values = F.transform(
        "_places", lambda index: csv_syntax.unquote(F.get("_fields", index))
    )
    output_columns = [F.col("_cells")[i].alias(name) for i, name in enumerate(columns)]
    records_df = (
        parsed_df.withColumn("_places", field_indices)
        .withColumn("_fields", F.explode_outer("records"))
        .dropna(subset="_fields")
        .withColumn("_cells", evaluate_once(values))
        .select("file_id", F.col("file_name").alias("source_file"), *output_columns)
    )
    return nullify_missing(records_df, columns)


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's row count, column count and status: ``loaded``, ``skipped`` (no records) or ``failed``."""
    row_count = F.array_size("records")
    return parsed_df.select(
        "file_id",
        "file_name",
        F.when(row_count > 0, "loaded")
        .when(row_count == 0, "skipped")
        .otherwise("failed")
        .alias("status"),
        F.coalesce(row_count, F.lit(0)).cast("bigint").alias("row_count"),
        F.when(row_count >= 0, F.array_size("header"))
        .otherwise(0)
        .cast("bigint")
        .alias("column_count"),
    )


def detect_header_drift(parsed_df: DataFrame, source: Source) -> DataFrame:
    """Report schema drift per file: ``absent`` expected columns (blocking) and ``extra`` columns (non-blocking)."""
    expected = F.lit(source.bronze_columns)
    actual = F.col("header")
    differences = F.concat(
        F.array_except(expected, actual), F.array_except(actual, expected)
    )
    is_missing = F.array_contains(expected, F.col("column_name"))
    return (
        parsed_df.withColumn("header", F.coalesce("header", F.array()))
        .select("file_id", F.explode(differences).alias("column_name"))
        .withColumns(
            {
                "finding": F.when(is_missing, "absent").otherwise("extra"),
                "blocking": is_missing,
            }
        )
    )
