"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def summary_frame(
    spark: SparkSession, records: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few run summary records, using literals to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    if not records:
        return empty_frame(spark, struct_type)
    structs = [F.struct(*map(F.lit, record)).cast(struct_type) for record in records]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
