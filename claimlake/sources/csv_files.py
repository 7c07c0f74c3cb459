"""Lossless reading and writing of CSV files with headers, as a single file or a folder.

Spark's CSV source is not used for reading: it lets an unclosed quote consume the rest of a file,
rewrites line breaks inside values, and cannot split a file with multiline values across tasks.
"""

import csv

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from claimlake.functions import csv_syntax
from claimlake.functions.cells import (
    is_number,
    nullify_missing,
    quoted,
    to_number,
    to_whole_number,
)
from claimlake.functions.evaluation import evaluate_once
from claimlake.runtime.sizes import input_bytes
from claimlake.sources.csv_large import split_into_records

# Files up to this size are loaded whole by one task. This affects parallelism only, not the parsed result.
SPLIT_ABOVE_BYTES = 32 << 20

FILE_NAME = "_file_name"

# Quotes are escaped by doubling them, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    rows_per_file: int = 50_000,
    compression: str | None = None,
) -> None:
    """Write ``df`` to a new folder of CSV files with headers, each small enough for one task to read."""
    df.write.options(**_DIALECT, maxRecordsPerFile=rows_per_file).csv(
        path, lineSep="\n", compression=compression
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw column names of a file, or of one file in a folder."""
    first_line = (
        spark.read.text(path, lineSep="\n")
        .filter(~F.col("value").isin("", "\r"))
        .first()
    )
    if first_line is None:
        raise ValueError(f"{path} has no header")
    return next(csv.reader([first_line.value]))


def read_csv(
    spark: SparkSession, path: str, split_above: int = SPLIT_ABOVE_BYTES
) -> DataFrame:
    """Read every column as a string, with missing values as null.

    Short records are padded with nulls. To avoid losing or misaligning values, the read fails if a
    record has more fields than the header, a file ends inside a quoted field, or headers differ
    between files. Files larger than ``split_above`` bytes are split across tasks.
    """
    return nullify_missing(
        read_raw_csv(spark, [path], read_header(spark, path), split_above).drop(
            FILE_NAME
        )
    )


def read_raw_csv(
    spark: SparkSession, paths: list[str], header: list[str], split_above: int
) -> DataFrame:
    """Read raw values from files of any size with the given header, adding a ``FILE_NAME`` column."""
    lines_df = spark.read.text(paths, lineSep="\n")
    is_large = F.col("_metadata.file_size") > split_above
    small_files_df = read_csv_per_file(spark.read, paths, header, ~is_large)
    if input_bytes(lines_df) <= split_above or lines_df.filter(is_large).isEmpty():
        return small_files_df
    records_df = split_into_records(lines_df.filter(is_large), header)
    large_files_df = records_df.withColumn(
        FILE_NAME, F.substring_index("file_path", "/", -1)
    )
    return small_files_df.union(_cells(large_files_df, header, FILE_NAME))


def read_csv_per_file(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    header: list[str],
    file_filter: Column,
) -> DataFrame:
    """Parse each file matching ``file_filter`` in the task that reads it, adding a ``FILE_NAME`` column."""
    files_df = reader.text(path, wholetext=True).filter(file_filter)
    text = F.concat(csv_syntax.strip_byte_order_mark(F.col("value")), F.lit("\n"))
    file_name = F.col("_metadata.file_name").alias(FILE_NAME)
    record = F.col("record")
    # Use posexplode_outer: with posexplode, Spark would split the text again to check for an empty array.
    records_df = files_df.select(
        file_name,
        F.posexplode_outer(csv_syntax.split_records(text)).alias("at", "record"),
    ).dropna()
    unclosed_quote_error = F.raise_error(
        F.concat(FILE_NAME, F.lit(" ends inside a quoted field"))
    )
    fields = F.when(record == "", unclosed_quote_error).otherwise(
        csv_syntax.parse_record(record)
    )
    parsed_df = records_df.select(
        FILE_NAME,
        (F.col("at") == 0).alias("is_header"),
        evaluate_once(fields).alias("fields"),
    )
    return _cells(parsed_df, header, FILE_NAME)


def _cells(records_df: DataFrame, header: list[str], *extra_columns: str) -> DataFrame:
    """Validate field counts and headers, drop header rows, and expand ``fields`` into columns."""
    fields = F.col("fields")
    is_data = (
        F.when(
            F.array_size(fields) > len(header),
            F.raise_error(f"A record has more than {len(header)} fields"),
        )
        .when(~F.col("is_header"), True)
        .when(F.lower(F.array_join(fields, "\n")) == "\n".join(header).lower(), False)
        .otherwise(F.raise_error(f"A file's header is not {', '.join(header)}"))
    )
    columns = [
        F.get(fields, i).alias(name or f"unnamed_{i}") for i, name in enumerate(header)
    ]
    return records_df.filter(is_data).select(*columns, *extra_columns)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores."""
    return df.toDF(*(name.strip().replace(" ", "_").lower() for name in df.columns))


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each string column.

    All rows are scanned in one pass, so a single nonconforming value widens the type. All-null
    columns are inferred as double. ``non_numbers`` counts the non-numeric values in each column.
    """

    def infer_column_type(name: str) -> Column:
        column = F.col(quoted(name))
        non_numeric_count = F.count_if(~is_number(column))
        all_integers = F.bool_and(
            F.when(column.isNotNull(), to_whole_number(column).isNotNull())
        )
        data_type = (
            F.when(non_numeric_count > 0, "string")
            .when(all_integers, "bigint")
            .otherwise("double")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            data_type.alias("inferred_type"),
            non_numeric_count.alias("non_numbers"),
        )

    return df.agg(
        F.array(*map(infer_column_type, df.columns)).alias("verdicts")
    ).select(F.inline("verdicts"))


def read_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV and cast columns to the types from ``infer_types``. Timestamps remain strings."""
    df = read_csv(spark, path)
    converters = {
        "bigint": to_whole_number,
        "double": to_number,
        "string": lambda column: column,
    }
    column_types = {
        row.column_name: row.inferred_type for row in infer_types(df).collect()
    }
    return df.select(
        [
            converters[column_types[name]](F.col(quoted(name))).alias(name)
            for name in df.columns
        ]
    )
