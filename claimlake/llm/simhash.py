"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. Matches per
pair are therefore counted over the (position, byte) posting lists. Pairs that reach this threshold
become candidates, and their exact distance is verified.

A single posting list holds 1/256 of all fingerprints, far too many to compare pairwise, so counting
starts from intersections of several lists. *Anchors* are sets of positions, chosen so that any
``8 - d`` positions contain at least one anchor. No pair is missed at any anchor size. Anchors are just
large enough to separate unrelated fingerprints: with four positions, about 12 in 50 billion collide.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import quoted
from claimlake.llm.arrays import offsets_to_run_ids, pairs_within_runs, run_offsets
from claimlake.llm.linking import (
    Edges,
    extend_components,
    find_components,
    find_edges_in_tiles,
)
from claimlake.llm.tasks import text_of, with_computed_columns
from claimlake.operators.skew import join_dimension
from claimlake.runtime.scratch import materialize

SEED = 42

_FINGERPRINT_BYTES = 8


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text: the bits set in over half of its word shingles' XXH64 hashes.

    Only A-Z are lowercased, words are split on ASCII whitespace, and repeated shingles count each time.
    A text with fewer than ``shingle_words`` words forms one shingle, and one with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little"
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    carry: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns each row's id, the ``carry`` passthrough columns, ``fingerprint`` (64 bits as a long),
    ``component_id`` (the minimum id in its component) and ``kept``, which is true for exactly one
    row per component, a row with that minimum id.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated. Repeated rows count as duplicates, and null ids sort last. Output columns overwrite
    passthrough columns of the same name, and empty input gives empty output.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.array(fingerprints, dtype=np.uint64).view(np.int64)]

    passthrough = F.struct(*map(quoted, dict.fromkeys([id_column, *carry]))).alias(
        "carried"
    )
    texts_df = documents.select(
        F.col(quoted(id_column)).alias("id"),
        text_of(text_column).alias("text"),
        passthrough,
    )
    fingerprints_df = with_computed_columns(
        texts_df, compute_fingerprints, "node long", F.col("text")
    ).drop("text")
    indexed_df = materialize(
        fingerprints_df.withColumn("row", F.monotonically_increasing_id())
    )

    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    nodes_df = materialize(
        indexed_df.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    linked_df = nodes_df.join(
        find_hamming_components(nodes_df.select("node"), max_distance), "node"
    )
    component_min_df = materialize(
        linked_df.groupBy("component").agg(F.min("first").alias("group_first"))
    )
    remapped_df = join_dimension(
        linked_df.select("node", "component"), component_min_df, "component", "inner"
    )
    canonical_df = nodes_df.join(remapped_df, "node", "left").select(
        "node", F.coalesce("group_first", "first").alias("first")
    )

    assignments_df = join_dimension(
        indexed_df.select("row", "node"), materialize(canonical_df), "node", "inner"
    )
    output_exprs = {
        "fingerprint": "node",
        "component_id": "first.id",
        "kept": "first.row = row",
    }
    passthrough_exprs = [
        f"carried.{quoted(name)}"
        for name in indexed_df.schema["carried"].dataType.names
        if name.lower() not in output_exprs
    ]
    joined_df = indexed_df.select("row", "carried").join(assignments_df, "row")
    return joined_df.selectExpr(
        *passthrough_exprs,
        *(f"{expr} AS {name}" for name, expr in output_exprs.items()),
    )


def find_hamming_components(
    nodes_df: DataFrame,
    max_distance: int,
    block_size: int = 256,
    anchor_size: int | None = None,
) -> DataFrame:
    """Return the ``component`` of each 64-bit ``node`` that is within ``max_distance`` bits of another.

    Nodes must be distinct. Buckets with more than ``block_size`` nodes are linked within blocks first,
    then across blocks for any nodes that remain unconnected.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(
            f"the distance must be from 0 to {_FINGERPRINT_BYTES - 2} bits"
        )
    anchor_size = min(
        anchor_size or nodes_df.count().bit_length() // 8 + 1,
        _FINGERPRINT_BYTES - max_distance - 1,
    )
    masks = np.array(
        [
            sum(0xFF << 8 * pos for pos in anchor)
            for anchor in select_anchors(max_distance, anchor_size)
        ],
        np.uint64,
    )
    anchored_df = nodes_df.withColumn(
        "anchor", F.explode(F.lit(masks.view(np.int64).tolist()).cast("array<long>"))
    )
    bucketed_df = anchored_df.withColumn(
        "bucket", F.xxhash64("anchor", F.col("node").bitwiseAND(F.col("anchor")))
    )
    candidate_buckets_df = materialize(
        bucketed_df.groupBy("bucket").count().filter("count > 1")
    )
    members_df = materialize(
        join_dimension(bucketed_df, candidate_buckets_df, "bucket", "inner")
    )

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        return find_edges_in_tiles(
            tiles_df.select("tile", "anchor", "node"),
            partial(_find_close_pairs, max_distance=max_distance),
        )

    block_id = F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col("count") / block_size))
    components_df = find_components(
        find_edges(members_df.withColumn("tile", F.xxhash64("bucket", block_id)))
    )
    oversized_df = members_df.filter(F.col("count") > block_size).drop("count")
    return (
        components_df
        if oversized_df.isEmpty()
        else extend_components(oversized_df, components_df, find_edges, block_size)
    )


def select_anchors(max_distance: int, size: int) -> list[tuple[int, ...]]:
    """Greedily select anchors of ``size`` byte positions so that any ``8 - max_distance`` positions contain one."""
    min_matches = _FINGERPRINT_BYTES - max_distance
    uncovered, anchors = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ], []
    while uncovered:
        candidates = combinations(range(_FINGERPRINT_BYTES), size)
        anchors.append(
            max(
                candidates,
                key=lambda anchor: sum(
                    positions.issuperset(anchor) for positions in uncovered
                ),
            )
        )
        uncovered = [
            positions
            for positions in uncovered
            if not positions.issuperset(anchors[-1])
        ]
    return anchors


def _find_close_pairs(rows: pa.RecordBatch, max_distance: int) -> Edges:
    """Index each tile by its non-anchor bytes, select pairs with enough matches, and verify their distance."""
    nodes, masks = (
        rows[name].to_numpy().view(np.uint64) for name in ("node", "anchor")
    )
    is_non_anchor = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    row_indices, positions = np.nonzero(is_non_anchor)
    tile_ids = offsets_to_run_ids(run_offsets(rows["tile"].to_numpy()))
    terms = (tile_ids[row_indices] * _FINGERPRINT_BYTES + positions) * 256 + nodes.view(
        np.uint8
    )[is_non_anchor.ravel()]
    order = np.argsort(terms, kind="stable")
    postings = row_indices[order]
    posting_offsets = run_offsets(terms[order])

    left_indices, right_indices = pairs_within_runs(posting_offsets)
    pairs, match_counts = np.unique(
        postings[left_indices] * len(nodes) + postings[right_indices],
        return_counts=True,
    )
    left, right = np.divmod(pairs, len(nodes))

    is_candidate = (
        match_counts + (~is_non_anchor).sum(axis=1)[left]
        >= _FINGERPRINT_BYTES - max_distance
    )
    left = nodes[left[is_candidate]]
    right = nodes[right[is_candidate]]
    is_close = np.bitwise_count(left ^ right) <= max_distance
    return left[is_close].view(np.int64), right[is_close].view(np.int64)
