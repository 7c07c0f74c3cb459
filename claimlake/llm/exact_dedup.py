"""Exact deduplication by most-significant-digit radix partitioning. Equality never relies on a hash.

Each text is split once into *digits*: byte chunks that get wider at each level. All texts start
in one group, and each level splits the unresolved groups by their next digit. A group is resolved
when it has one member or its texts have no bytes left. Most texts are resolved by their first few
dozen bytes, so their remaining bytes are never compared.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import quoted
from claimlake.operators.frames import union_all
from claimlake.operators.skew import join_dimension
from claimlake.runtime.scratch import shuffle_cleanup, materialize

# Chunk width in bytes at each level. A final chunk holds the remainder of the text.
CHUNK_WIDTHS = (96, 1_024, 32_768)

_WHITESPACE = " \t\n\v\f\r"


def remove_whitespace(text: Column) -> Column:
    """Return the comparison key: UTF-8 bytes with ASCII whitespace removed, treating null as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in _WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def find_exact_duplicates(
    documents: DataFrame,
    *,
    carry: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
    digit_widths: Sequence[int] = CHUNK_WIDTHS,
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace.

    Returns each row's id, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.
    Exactly one row per group is kept: the one with the most code points, then the lowest id.

    Null, empty and blank texts form one group. Long texts are compared without truncation.
    Repeated rows count as duplicates, and null ids sort last. Output columns overwrite ``carry``
    columns of the same name. Empty input produces empty output.
    """
    output_exprs = {
        "keep_id": "best.id",
        "group_size": "size",
        "kept": "best.row = row",
    }
    carry_columns = [
        name
        for name in dict.fromkeys([id_column, *carry])
        if name.lower() not in output_exprs
    ]
    chunks = materialize(
        _split_into_chunks(
            documents, id_column, text_column, carry_columns, digit_widths
        ),
        by="level",
    )
    with shuffle_cleanup(documents.sparkSession):
        resolved = union_all(_resolve_groups(chunks))
    joined = chunks.filter("level = 0").select("row", "carried").join(resolved, "row")
    return joined.selectExpr(
        "carried.*", *(f"{expr} AS {name}" for name, expr in output_exprs.items())
    )


def _split_into_chunks(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    carry_columns: list[str],
    widths: Sequence[int],
) -> DataFrame:
    """Return one row per text chunk. Level 0 also holds ``claim``, the sort key whose minimum picks the row to keep."""
    text = F.col(quoted(text_column)).cast("string")
    doc_id = F.col(quoted(id_column))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        remove_whitespace(text).alias("bytes"),
        (-F.coalesce(F.length(text), F.lit(0))).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.struct(*map(quoted, carry_columns)).alias("carried"),
    )
    size = F.length("bytes")
    level = F.col("level")
    start = F.col("start")
    starts = F.filter(
        F.lit([0, *accumulate(widths)]), lambda offset: (offset == 0) | (offset < size)
    )
    width = F.coalesce(F.get(F.lit(list(widths)), level), size - start)
    return rows.select("*", F.posexplode(starts).alias("level", "start")).select(
        "row",
        F.col("bytes").substr(start + 1, width).alias("digit"),
        (start + width >= size).alias("ended"),
        F.when(level == 0, F.struct("shortness", "unnamed", "id", "row")).alias(
            "claim"
        ),
        F.when(level == 0, F.col("carried")).alias("carried"),
        "level",
    )


def _resolve_groups(chunks: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows resolved at each level, with their group's ``size`` and minimum sort key (``best``)."""
    members = chunks.filter("level = 0").select(
        F.lit(0).alias("part"), "row", "claim", "digit", "ended"
    )
    for level in count(1):
        refined = _refine_groups(members)
        is_unresolved = (F.col("size") > 1) & ~F.col("ended")
        yield refined.filter(~is_unresolved).select("row", "size", "best")
        unresolved = refined.filter(is_unresolved).select(
            F.col("best.row").alias("part"), "row", "claim"
        )
        if unresolved.isEmpty():
            return
        next_chunks = chunks.filter(F.col("level") == level).select(
            "row", "digit", "ended"
        )
        # Unresolved rows are narrow and evenly distributed, so use them as the build side and avoid sorting wide chunks.
        members = materialize(next_chunks.join(unresolved.hint("shuffle_hash"), "row"))


def _refine_groups(members: DataFrame) -> DataFrame:
    """Split each ``part`` by digit and add the new group's ``size`` and minimum sort key (``best``) to each row.

    Groups are counted with partial aggregation and large groups are salted in the join, so a
    single task never has to hold a whole group.
    """
    group_keys = ["part", "digit", "ended"]
    groups = members.groupBy(*group_keys).agg(
        F.count("*").alias("size"), F.min("claim").alias("best")
    )
    joined = join_dimension(members, materialize(groups.filter("size > 1")), group_keys)
    stats_with_defaults = [
        F.coalesce("size", F.lit(1)).alias("size"),
        F.coalesce("best", "claim").alias("best"),
    ]
    return materialize(joined.select("row", "claim", "ended", *stats_with_defaults))
