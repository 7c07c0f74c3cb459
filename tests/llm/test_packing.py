import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm import queries
from claimlake.llm.packing import assemble_sequences, pack_pieces
from claimlake.llm.patterns import (
    pack_best_fit_decreasing,
    choose_patterns,
    fit_repeats,
    enumerate_full_patterns,
)
from claimlake.llm.token_pieces import tokenize_into_pieces
from claimlake.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import make_documents_df, make_prose, read_stored_rows
from tests.support import collect_rows


def check_and_count_sequences(placements, capacity):
    """Assert that ``(sequence_id, offset, length)`` placements have no gaps or overflow; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_packs_each_token_once_with_near_optimal_sequence_count(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 2_048)):
            chunk = ids[start : start + 2_048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed_rows = collect_rows(queries.packed_sequences(spark, corpus))
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    min_sequences = math.ceil(sum(row[3] for row in expected) / 2_048)
    assert (
        min_sequences
        <= check_and_count_sequences([(*row[5:], row[3]) for row in packed_rows], 2_048)
        <= 1.005 * min_sequences + 1
    )


def test_assembled_sequences_preserve_token_ids(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [make_prose(seed, 3 * seed) for seed in range(12)] + ["a" + " a" * 14]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, enumerate(texts)).withColumn("ids", F.lit(1)),
        path,
        16,
        50_256,
    )
    packed_df = pack_pieces(pieces_df, 16)
    sequences = dict(
        collect_rows(assemble_sequences(packed_df), "sequence_id", "packed_ids")
    )
    unpacked_ids = defaultdict(list)
    for doc_id, _, length, sequence_id, offset in sorted(
        collect_rows(packed_df.drop("start", "packed_ids"))
    ):
        unpacked_ids[doc_id] += struct.unpack_from(
            f"<{length}I", sequences[sequence_id], 4 * offset
        )
    assert unpacked_ids == {
        i: [*Tokenizer.from_file(path).encode(text).ids, 50_256]
        for i, text in enumerate(texts)
    }
    assert pieces_df.filter(F.col("doc_id") == 12).count() == 1


def test_packs_duplicate_rows_separately_and_leaves_invalid_lengths_unassigned(
    spark, as_if_large
):
    lengths = [3] * 2_000 + [7] * 1_000 + [None, 0, 11]
    pieces_df = spark.createDataFrame(
        [(length, "x", "y", "z") for length in lengths],
        "length int, offset string, rank string, row string",
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == ["length", "rank", "row", "sequence_id", "offset"]
    placements = collect_rows(packed_df, "sequence_id", "offset", "length")
    assert {placement for placement in placements if placement[0] is None} == {
        (None, None, length) for length in (None, 0, 11)
    }
    assert (
        check_and_count_sequences(
            [placement for placement in placements if placement[0] is not None], 10
        )
        == 1_334
    )


def test_all_full_patterns_are_enumerated():
    histogram = np.array([0, 1, 1, 0, 1, 1, 1, 0, 1, 1, 0, 0, 1])
    lengths = [*np.flatnonzero(histogram)[::-1].tolist(), 0]
    expected = [
        pattern
        for pattern in combinations_with_replacement(lengths, 3)
        if sum(pattern) == 12
    ]
    assert sorted(map(tuple, enumerate_full_patterns(histogram).T.tolist())) == sorted(
        expected
    )


def test_fit_repeats_satisfies_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1_000, 40))
    patterns = enumerate_full_patterns(histogram)
    selected, repeats = fit_repeats(patterns, histogram)
    matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns.T]
    ).T
    negative_gradient = matrix.T @ (histogram[1:] - matrix[:, selected] @ repeats)
    assert (
        (repeats > 0).all()
        and negative_gradient.max() < 0.05
        and np.abs(negative_gradient[selected]).max() < 0.05
    )


def test_pattern_packing_outperforms_best_fit_on_adversarial_input():
    histogram = np.bincount([51, 27, 26, 23, 23] * 600, minlength=101)
    assert (
        sum(pattern.repeats for pattern in pack_best_fit_decreasing(histogram.tolist()))
        == 1_100
    )
    full_pattern, *other_patterns = choose_patterns(histogram)
    assert (
        full_pattern == (((51, 1), (26, 1), (23, 1)), 600)
        and sum(pattern.repeats for pattern in other_patterns) == 600 / 3 + 600 / 4
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=30))
def test_patterns_cover_histogram_exactly(counts):
    packed_counts = [0] * (len(counts) + 1)
    for lengths, repeats in choose_patterns(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(
            length * count for length, count in lengths
        ) <= len(counts)
        for length, count in lengths:
            packed_counts[length] += count * repeats
    assert packed_counts == [0, *counts]


def test_rejects_capacity_with_too_many_patterns(spark):
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(spark.range(1).toDF("length"), 100_000)
