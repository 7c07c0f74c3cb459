"""Initial profiling of a CSV delivery, read directly from the raw files."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.quality.profiling import report_per_source, table_shape
from claimlake.sources.csv_files import infer_types, read_csv


def file_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and columns in each of the five CSV files, for comparison with the sender's counts."""
    return report_per_source(
        spark,
        lambda source: table_shape(read_csv(spark, f"{folder}/{source.file_name}")),
    )


def column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the data type of each column in the five CSV files, which are otherwise read as strings."""
    return report_per_source(
        spark,
        lambda source: infer_types(read_csv(spark, f"{folder}/{source.file_name}")),
    )
