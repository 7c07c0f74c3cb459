"""Pack document pieces into as few training sequences as their lengths allow.

Only the length histogram is collected to the driver. The patterns chosen from it become a small
slot table, and each piece is joined to its slot by its rank among pieces of the same length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.llm.patterns import PackingPattern, choose_patterns
from claimlake.operators.skew import salt_count
from claimlake.runtime.scratch import materialize

# There are about capacity**2 / 12 candidate patterns, or 22 million at this limit.
MAX_CAPACITY = 16_384

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Sequences are numbered from 0, are filled contiguously from offset 0 and hold at most
    ``capacity`` tokens. Every row, including duplicates, gets its own position; assignment among
    equal lengths is arbitrary. Both columns are null if the length is null or outside 1 to ``capacity``.
    Existing columns with these names are replaced, and empty input produces empty output.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY}")
    spark = pieces.sparkSession
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).alias("length")
    row_id = F.monotonically_increasing_id().alias("row")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            valid_length, row_id, F.struct("*").alias("piece")
        )
    )
    salted = materialized.withColumn(
        "salt", F.pmod(F.xxhash64("row"), F.lit(salt_count(spark)))
    )
    bucket_counts = salted.groupBy("length", "salt").count()

    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in (
        materialized.dropna(subset="length").groupBy("length").count().collect()
    ):
        histogram[length] = count
    slots = _build_slots(spark, choose_patterns(histogram))

    rank = F.col("rank")
    join_condition = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    assigned = _rank_within_length(salted, bucket_counts).join(
        F.broadcast(slots), join_condition, "left"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``packed_ids`` and the pieces' start ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "packed_ids"))
    ).alias("pieces")
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    concatenated = F.aggregate(
        "pieces.packed_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concatenated.alias("packed_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(salted: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting the window to avoid sending a whole length to one task."""
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    )
    joined = salted.join(
        bucket_counts.select("length", "salt", bucket_offset.alias("before")),
        ["length", "salt"],
        "left",
    )
    return joined.withColumn("rank", F.col("before") + rank_in_bucket)


def _build_slots(spark: SparkSession, patterns: Sequence[PackingPattern]) -> DataFrame:
    """Build the slot table, one row per pattern and length. The capacity bounds its size, regardless of corpus size."""
    slots, next_ranks, sequence_id = [], {}, 0
    for lengths, repeats in patterns:
        offset = 0
        for length, multiplicity in lengths:
            first_rank = next_ranks.get(length, 0)
            next_ranks[length] = first_rank + multiplicity * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    next_ranks[length],
                    multiplicity,
                    sequence_id,
                    offset,
                )
            )
            offset += multiplicity * length
        sequence_id += repeats
    columns = np.array(slots, dtype=np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))
