import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake.llm import buckets, minhash, queries
from claimlake.llm.line_dedup import remove_duplicate_lines
from claimlake.llm.minhash import LineSimilarity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_near_duplicate,
    reference_connected_components,
    make_prose,
    read_stored_rows,
)
from tests.support import row_multiset, collect_rows


def shingles(line):
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def reference_removed_lines(rows, are_candidates=lambda a, b: True):
    """Return ``(doc_id, line_number)`` for each line removed by all-pairs comparison. Rows must be sorted by ID."""
    raw_lines = [
        (doc_id, line_number, line)
        for doc_id, text in rows
        for line_number, line in enumerate((text or "").split("\n"))
    ]
    trimmed_lines = [
        (doc_id, line_number, line.removesuffix("\r").strip(" "))
        for doc_id, line_number, line in raw_lines
    ]
    lines = list(dict.fromkeys(line for *_, line in trimmed_lines if line))
    shingle_sets = [shingles(line) for line in lines]
    similar_pairs = (
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    component_by_line = dict(
        zip(
            lines,
            reference_connected_components(
                len(lines),
                (
                    (a, b)
                    for a, b in similar_pairs
                    if are_candidates(lines[a], lines[b])
                ),
            ),
        )
    )
    first_occurrences = {}
    return {
        (doc_id, line_number)
        for doc_id, line_number, line in trimmed_lines
        if line
        and first_occurrences.setdefault(component_by_line[line], (doc_id, line_number))
        != (doc_id, line_number)
    }


def collect_removed_lines(result_df):
    return set(collect_rows(result_df.select("doc_id", F.explode("removed_lines"))))


def test_keeps_first_line_of_each_near_duplicate_group(spark):
    notice = "Subscribe to our made-up newsletter for weekly offers and news"
    rows = [
        (2, f"{notice}!\n\nSecond body.\n  Short \r"),
        (1, f"First body.\n{notice}.\nShort\nShort\n"),
        (None, f"{notice}?\nUnnamed body."),
        (3, notice),
        (4, None),
    ]
    result_df = remove_duplicate_lines(
        make_documents_df(spark, rows).withColumns(
            {"removed_lines": F.lit("x"), "id": F.lit("mine")}
        )
    )
    assert {
        doc_id: rest
        for doc_id, *rest in collect_rows(
            result_df, "doc_id", "text", "removed_lines", "id"
        )
    } == {
        1: [f"First body.\n{notice}.\nShort\n", [3], "mine"],
        2: ["\nSecond body.", [0, 3], "mine"],
        3: ["", [0], "mine"],
        4: [None, [], "mine"],
        None: ["Unnamed body.", [0], "mine"],
    }


@pytest.mark.parametrize("block_size", [256, 5])
def test_links_all_similar_pairs_sharing_an_lsh_band(spark, as_if_large, block_size):
    rng = random.Random(0)
    base_line = make_prose(0, 45)
    chain = [make_prose(1, 45)]
    for step in range(25):
        chain.append(make_near_duplicate(chain[-1], step, 2))
    lines = chain + [
        make_near_duplicate(base_line, seed, rng.randint(0, 4)) for seed in range(200)
    ]
    lines += [
        f"{make_prose(seed, rng.randint(2, 12))} {make_prose(2, 45)}"
        for seed in range(300, 400)
    ]
    lines += [make_prose(seed, rng.randint(1, 30)) for seed in range(500, 600)]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)]
    bands = dict(zip(lines, LineSimilarity().band_keys(lines)))
    expected = reference_removed_lines(
        rows, lambda left, right: (bands[left] == bands[right]).any()
    )
    assert (
        collect_removed_lines(
            remove_duplicate_lines(
                make_documents_df(spark, rows), block_size=block_size
            )
        )
        == expected
    )
    assert len(expected) >= 0.99 * len(reference_removed_lines(rows))


def test_sample_deduplication_matches_all_pairs_reference(spark, sample):
    rows = sorted(
        read_stored_rows(sample, "documents", "doc_id", "text"),
        key=lambda row: row[1][-40:],
    )[:120]
    assert collect_removed_lines(
        remove_duplicate_lines(make_documents_df(spark, rows))
    ) == reference_removed_lines(sorted(rows))


def test_preserves_edge_case_rows_and_treats_identical_rows_as_one_document(
    spark, odd_corpus
):
    expected = [
        (doc_id, "" if (doc_id, text) == (None, make_prose(101, 40)) else text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert row_multiset(
        queries.deduplicated_lines(spark, odd_corpus), "doc_id", "text"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.deduplicated_lines(spark, empty_corpus).collect() == []


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab😀", min_size=1, max_size=14), min_size=2, max_size=8),
    st.sampled_from([0.3, 0.5, 0.8, 1.0]),
)
def test_verification_matches_exact_jaccard_similarity(lines, threshold):
    similarity = LineSimilarity(threshold)
    pairs = list(combinations(range(len(lines)), 2))
    expected = [
        jaccard(shingles(lines[a]), shingles(lines[b])) >= threshold for a, b in pairs
    ]
    assert similarity.alike_pairs(*zip(*combinations(lines, 2))).tolist() == expected
    assert [similarity.alike_matrix(lines)[pair] for pair in pairs] == expected


def test_verification_is_exact_with_large_alphabet_and_low_memory_limit(monkeypatch):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 999)
    full_line = "".join(map(chr, range(0x4E00, 0x4E00 + 10_004)))
    lines = [full_line, full_line[:8_004], full_line[:8_003]]
    assert LineSimilarity().alike_pairs([full_line] * 2, lines[1:]).tolist() == [
        True,
        False,
    ]
    assert np.argwhere(LineSimilarity().alike_matrix(lines)).tolist() == [
        [0, 1],
        [1, 2],
    ]


@pytest.mark.parametrize("words", [4, 30, 300])
def test_lsh_finds_pairs_near_threshold_in_short_and_long_lines(words):
    lines = [make_prose(seed, words, "zw") for seed in range(1_500)]
    pairs = [(line, line[: round(4 + 0.82 * (len(line) - 4))]) for line in lines]
    similar_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.9
    ]
    left_bands, right_bands = (
        LineSimilarity().band_keys(side) for side in zip(*similar_pairs)
    )
    assert (
        len(similar_pairs) > 1_000
        and (left_bands == right_bands).any(axis=1).mean() > 0.995
    )
    false_positive_probs = [
        LineSimilarity().recall(jaccard(shingles(line), shingles(next_line)))
        for (line, _), (next_line, _) in pairwise(similar_pairs)
    ]
    assert (left_bands[1:] == left_bands[:-1]).any(axis=1).mean() == pytest.approx(
        np.mean(false_positive_probs), rel=0.5, abs=0.002
    )


def test_large_bucket_sends_only_three_entries_to_its_primary_shard():
    def get_shard_sizes(hashes):
        shards, packed = buckets._partition_by_shard(
            np.full(len(hashes), 77), np.array(hashes), 1_000
        )
        return {
            shard: len(entries) // 16 for shard, entries in zip(shards.tolist(), packed)
        }

    (primary_shard,) = get_shard_sizes([5])
    first_sizes = get_shard_sizes(range(10, 500))
    second_sizes = get_shard_sizes(range(600, 900))
    assert first_sizes[primary_shard] == second_sizes[primary_shard] == 3 and set(
        first_sizes
    ) & set(second_sizes) == {primary_shard}
