"""Bounded, deterministic sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import quoted
from claimlake.runtime.scratch import materialize

# A higher label cardinality indicates that the wrong column was specified.
MAX_LABELS = 1_000

_HASH_RANGE = 1 << 40


def count_labels(df: DataFrame, label_column: str) -> dict:
    """Return the row count for each non-null label."""
    label = F.col(quoted(label_column))
    counts = dict(
        df.filter(label.isNotNull()).groupBy(label).count().take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label_column} has more than {MAX_LABELS} different values")
    return counts


def balanced_sample(df: DataFrame, label_column: str, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` labelled rows, split evenly among labels with enough rows.

    Rows are sampled by a hash of their values, so the result does not depend on partitioning. The
    sample is deduplicated, and the ``draw`` column provides a deterministic sort key.
    """
    counts = count_labels(df, label_column)
    fraction_entries = []
    remaining = max_rows
    for index, (label, count) in enumerate(
        sorted(counts.items(), key=lambda item: (item[1], item[0]))
    ):
        quota = min(count, remaining // (len(counts) - index))
        fraction_entries += F.lit(label), F.lit(quota / count)
        remaining -= quota
    fraction = (
        F.try_element_at(F.create_map(*fraction_entries), F.col(quoted(label_column)))
        if counts
        else F.lit(0)
    )
    hashed = df.withColumn(
        "draw", F.pmod(F.xxhash64(*map(quoted, df.columns)), F.lit(_HASH_RANGE))
    )
    sampled = materialize(
        hashed.filter(F.col("draw") < fraction * _HASH_RANGE).distinct()
    )
    # Hash sampling may slightly exceed max_rows. Trim the excess from the downsampled labels.
    sort_key = F.when(
        fraction < 1, F.try_divide(F.col("draw") + 1, fraction)
    ).otherwise(0)
    cutoff_row = (
        sampled.select(sort_key.alias("luck")).orderBy("luck").offset(max_rows).first()
    )
    return sampled.filter(sort_key < cutoff_row.luck) if cutoff_row else sampled
