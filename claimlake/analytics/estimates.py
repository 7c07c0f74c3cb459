"""Approximate aggregations using bounded-size sketches, for when exact results need too large a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.analytics.billing import priced_charges
from claimlake.functions.times import utc_date

ALL_YEARS = "ALL"

# 2 ** 13 registers: at most a few kilobytes per sketch, with a standard error of about 1%.
_HLL_LG_CONFIG_K = 13

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_reach_sketches(encounters: DataFrame) -> DataFrame:
    """Aggregate cleaned encounters into a row count and a HyperLogLog patient sketch per provider and year."""
    year = F.date_format(utc_date(F.col("encounter_date")), "yyyy")
    return (
        encounters.dropna(subset="provider_id")
        .groupBy("provider_id", year.alias("period"))
        .agg(
            F.count("*").alias("encounter_rows"),
            F.hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("patients"),
        )
    )


def estimate_provider_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per provider, by year and overall, from ``build_reach_sketches`` output.

    Sketches from later batches can be appended: a patient who appears in several is counted once.
    """
    with_all_years = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit(ALL_YEARS)))
    )
    return with_all_years.groupBy("provider_id", "period").agg(
        F.sum("encounter_rows").alias("encounter_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_estimate"),
    )


def estimate_charge_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 price of each procedure. Estimates are observed prices, not interpolated."""
    percentiles = F.percentile_approx(
        "transaction_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        priced_charges(postings)
        .groupBy("procedure_code")
        .agg(
            F.count("*").alias("charge_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each given string column that occur in at least ``min_share`` of all rows.

    The first pass collects a bounded set of candidates per column (Misra and Gries, 1982), with no
    false negatives. The second counts only those candidates, which avoids shuffling entire columns.
    """
    column_names = list(columns)
    join_keys = ["column_name", "key_value"]
    # At most 2 / min_share candidates per column, regardless of table size.
    candidates = (
        df.freqItems(column_names, support=min_share / 2)
        .toDF(*column_names)
        .unpivot([], column_names, *join_keys)
        .withColumn("key_value", F.explode("key_value"))
    )
    return (
        df.unpivot([], column_names, *join_keys)
        .join(F.broadcast(candidates), join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("rows_estimate"),
            F.lit(df.count()).cast("bigint").alias("total_rows"),
        )
        .filter(F.col("rows_estimate") / F.col("total_rows") >= min_share)
    )
