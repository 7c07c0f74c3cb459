"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence in each cluster.

1. Bucket every line by its MinHash bands. Only keys and hashes are shuffled, and only lines that
   share a bucket or occur more than once become candidates.
2. Verify each bucket member against the bucket's leader by exact Jaccard similarity, and merge
   the matches with union-find. This resolves most buckets in linear time.
3. In the remaining buckets, verify all members that are still unconnected against the rest.
4. Keep the first line occurrence in each connected component.

Both sides of each join come directly from a shuffle, so adaptive query execution can split the
skewed partition of a very common line across many tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import quoted
from claimlake.llm.arrays import pairs_within_runs, run_offsets
from claimlake.llm.buckets import BucketEntries, find_shared_buckets
from claimlake.llm.linking import (
    EDGE_SCHEMA,
    Edges,
    extend_components,
    find_components,
    find_edges_in_tiles,
)
from claimlake.llm.minhash import LineSimilarity
from claimlake.llm.tasks import Batches, map_batches, iter_slices
from claimlake.runtime.files import unique_name
from claimlake.runtime.scratch import shuffle_cleanup, materialize

# ``hash`` alone is the lookup key for a line's text; together with ``check`` it forms a 127-bit line identifier.
_LINE_KEY_COLUMNS = ["hash", "check"]


def remove_duplicate_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 256,
) -> DataFrame:
    """Deduplicate similar lines, keeping the earliest occurrence in the document with the lowest id.

    Returns every row with its deduplicated text and ``removed_lines``, the zero-based numbers of
    the removed lines. Lines are split on LF and compared without a trailing CR or surrounding
    spaces. Blank lines are always kept, and texts with no removals, including nulls, are unchanged.

    Long texts and lines are compared in full. Null ids sort last. Rows with the same id and text
    count as one document and get the same result. An existing ``removed_lines`` column is
    overwritten, and empty input produces empty output. ``block_size`` bounds memory per task
    and does not affect the result.
    """
    doc_id = F.col(quoted(id_column))
    text = F.col(quoted(text_column)).cast("string")
    lines = _explode_lines(documents, doc_id, text)
    with shuffle_cleanup(documents.sparkSession):
        hashed_lines = lines.select(
            "line", "hash", F.xxhash64("place").alias("occurrence")
        )
        members = materialize(
            find_shared_buckets(
                hashed_lines, partial(_generate_bucket_entries, similarity=similarity)
            )
        )
        occurrences = _find_candidate_lines(lines, members)
        texts = (
            occurrences.dropna(subset="line")
            .select(*_LINE_KEY_COLUMNS, "line")
            .distinct()
        )
        candidates = materialize(
            texts.withColumn("node", F.monotonically_increasing_id())
        )
        clusters = _cluster_similar_lines(
            members.filter(_is_band_bucket()), candidates, similarity, block_size
        )
        removals = _find_lines_to_remove(
            occurrences,
            candidates.join(clusters, "node").select(*_LINE_KEY_COLUMNS, "component"),
        )

    temp_column = unique_name("removal")
    removal = F.col(temp_column)
    join_condition = doc_id.eqNullSafe(removal["id"]) & (
        F.xxhash64(text) == removal["version"]
    )
    joined = documents.join(
        removals.select(F.struct("*").alias(temp_column)).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    deduplicated_text = F.when(removal.isNull(), text).otherwise(
        _remove_lines(text, removal["numbers"])
    )
    output_exprs = {
        text_column: deduplicated_text,
        "removed_lines": F.coalesce(removal["numbers"], F.array()),
    }
    return joined.withColumns(output_exprs).drop(temp_column)


def _explode_lines(documents: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """Return one row per non-blank ``line``, with its key columns and ``place``, a corpus-wide sort key."""
    versions = documents.select(
        doc_id.alias("id"), F.xxhash64(text).alias("version"), text.alias("text")
    )
    numbered = versions.select(
        "id",
        "version",
        F.posexplode_outer(F.split("text", "\n")).alias("number", "line"),
    )
    trimmed = F.expr(
        r"trim(if(endswith(line, '\r'), left(line, length(line) - 1), line))"
    )
    return (
        numbered.withColumn("line", trimmed)
        .filter("line <> ''")
        .select(
            "line",
            F.xxhash64("line").bitwiseOR(1).alias("hash"),
            F.xxhash64(F.lit(1), "line").alias("check"),
            F.struct(
                F.col("id").isNull().alias("unnamed"), "id", "version", "number"
            ).alias("place"),
        )
    )


def _generate_bucket_entries(
    batches: Batches, similarity: LineSimilarity
) -> Iterator[BucketEntries]:
    """Yield occurrences bucketed by line hash (odd keys) and line hashes bucketed by MinHash band (even keys)."""
    for batch in batches:
        yield batch["hash"].to_numpy(), batch["occurrence"].to_numpy()
        hashes, first_indices = np.unique(batch["hash"].to_numpy(), return_index=True)
        lines = batch["line"].take(first_indices)
        for chunk in iter_slices([lines]):
            keys = similarity.band_keys(lines[chunk].to_numpy(zero_copy_only=False))
            yield keys.ravel() & ~1, np.repeat(hashes[chunk], similarity.bands)


def _is_band_bucket() -> Column:
    return F.col("bucket").bitwiseAND(1) == 0


def _find_candidate_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return occurrences of lines that repeat or share a band. ``line`` is null unless it shares a band."""
    by_hash = members.groupBy(
        F.when(_is_band_bucket(), F.col("member"))
        .otherwise(F.col("bucket"))
        .alias("hash")
    )
    candidate_hashes = materialize(
        by_hash.agg(F.bool_or(_is_band_bucket()).alias("shares_band"))
    )
    matched = lines.join(candidate_hashes.hint("shuffle_hash"), "hash")
    return materialize(
        matched.select(
            *_LINE_KEY_COLUMNS,
            "place",
            F.when(F.col("shares_band"), F.col("line")).alias("line"),
        )
    )


def _cluster_similar_lines(
    members: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    block_size: int,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is similar to another node in one of its buckets."""
    texts = candidates.select("hash", "node", "line")
    pairs = (
        members.filter("member <> leader")
        .select(F.col("member").alias("hash"), "leader")
        .distinct()
    )
    text_pairs = pairs.join(texts.toDF("leader", "neighbour", "other"), "leader").join(
        texts, "hash"
    )
    verify = partial(_filter_similar_pairs, similarity=similarity)
    components = find_components(
        map_batches(
            text_pairs.select("node", "neighbour", "line", "other"), verify, EDGE_SCHEMA
        )
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_texts = tiles.join(texts, "node").select(
            "tile", "node", "component", "line"
        )
        return find_edges_in_tiles(
            with_texts, partial(_find_similar_pairs_in_tiles, similarity=similarity)
        )

    large_buckets = members.filter("NOT is_pair").select(
        "bucket", F.col("member").alias("hash")
    )
    return extend_components(
        large_buckets.join(texts, "hash").select("bucket", "node"),
        components,
        find_edges,
        block_size,
    )


def _filter_similar_pairs(
    batches: Batches, similarity: LineSimilarity
) -> Iterator[Edges]:
    for batch in batches:
        for chunk in iter_slices([batch["line"], batch["other"]]):
            nodes, neighbours, lines, others = (
                column[chunk].to_numpy(zero_copy_only=False) for column in batch.columns
            )
            is_similar = similarity.alike_pairs(lines, others)
            yield nodes[is_similar], neighbours[is_similar]


def _find_similar_pairs_in_tiles(
    rows: pa.RecordBatch, similarity: LineSimilarity
) -> Edges:
    """Prefilter unconnected pairs across all tiles in one pass, then verify only the remaining candidate lines."""
    tiles, nodes, components, lines = (
        column.to_numpy(zero_copy_only=False) for column in rows.columns
    )
    left, right = pairs_within_runs(run_offsets(tiles))
    unconnected = np.column_stack([left, right])[components[left] != components[right]]
    candidates = np.unique(unconnected[similarity.may_be_alike(lines, unconnected)])
    groups = (
        candidates[start:stop]
        for start, stop in pairwise(run_offsets(tiles[candidates]))
    )
    matches = (
        group[np.argwhere(similarity.alike_matrix(lines[group]))] for group in groups
    )
    endpoints = np.concatenate([np.empty((0, 2), dtype=np.intp), *matches])
    return nodes[endpoints[:, 0]], nodes[endpoints[:, 1]]


def _find_lines_to_remove(occurrences: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the ``id``, ``version`` and line ``numbers`` to remove for each affected document."""
    group_keys = [
        F.coalesce("component", name).alias(name) for name in _LINE_KEY_COLUMNS
    ]
    grouped = materialize(
        occurrences.join(clusters, _LINE_KEY_COLUMNS, "left").select(
            *group_keys, "place"
        )
    )
    earliest = materialize(
        grouped.groupBy(*_LINE_KEY_COLUMNS).agg(F.min("place").alias("first"))
    )
    duplicates = (
        grouped.join(earliest, _LINE_KEY_COLUMNS)
        .filter(F.col("place") != F.col("first"))
        .select("place.*")
    )
    return materialize(
        duplicates.groupBy("id", "version").agg(
            F.sort_array(F.collect_set("number")).alias("numbers")
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(remaining_numbers, lambda number: lines[number])
        )

    # Wrap in a one-element array so the text is split only once, however often its lines are referenced.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
