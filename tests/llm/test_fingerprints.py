from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlake.llm.arrays import mix64
from claimlake.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    compute_text_signatures,
    compute_weighted_minhash,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_near_duplicate,
    make_prose,
)
from tests.support import collect_rows


def generalised_jaccard(text, other):
    left_counts = Counter(text.lower().split())
    right_counts = Counter(other.lower().split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


@pytest.mark.parametrize(
    "text, other",
    [
        ("a", "a a a a"),
        ("a a a b", "A b b b"),
        ("a " * 1_000 + "b", "a " * 700 + "b " * 300),
        (make_prose(1, 400), make_near_duplicate(make_prose(1, 400), 1, 100)),
        (make_prose(1, 3_000), make_prose(2, 3_000)),
        ("one two", "three four"),
    ],
    ids=range(6),
)
def test_collision_rate_matches_generalised_jaccard(text, other):
    left_signature, right_signature = compute_text_signatures(
        pa.array([text, other]), 5_000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        generalised_jaccard(text, other), abs=0.025
    )


def test_weighted_minhash_supports_fractional_weights():
    terms = mix64(np.array([1, 2, 1, 2], dtype=np.uint64))
    weights = np.array([0.3, 2.5, 0.9, 1.0])
    left_signature, right_signature = compute_weighted_minhash(
        terms, weights, np.arange(4), np.array([0, 2]), 5_000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        1.3 / 3.4, abs=0.025
    )


def test_collision_rate_holds_when_term_count_exceeds_pool_size():
    num_rare, num_frequent = 100_000, 50
    terms = np.arange(num_rare + num_frequent, dtype=np.uint64)
    weights = np.where(terms < num_rare, 1, num_rare // num_frequent)
    entries = np.append(np.arange(len(terms)), np.arange(num_rare, len(terms)))
    full_signature, frequent_signature = compute_weighted_minhash(
        terms, weights, entries, np.array([0, len(terms)]), 2_000
    )
    assert (full_signature == frequent_signature).mean() == pytest.approx(
        0.5, abs=0.035
    )


def test_fingerprint_samples_are_independent():
    pairs = [(f"a{i} a{i} b{i} c{i}", f"a{i} b{i} b{i} d{i}") for i in range(2_000)]
    left_signatures, right_signatures = (
        compute_text_signatures(pa.array(texts), 128) for texts in zip(*pairs)
    )
    assert (left_signatures == right_signatures).mean(axis=1).std() == pytest.approx(
        (1 / 3 * 2 / 3 / 128) ** 0.5, rel=0.1
    )


def test_fingerprint_is_independent_of_other_rows(spark):
    fingerprinted_df = with_fingerprints(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
            "fingerprint", F.lit("clash")
        ),
        samples=16,
    )
    rows = collect_rows(
        fingerprinted_df.select(
            "text", "fingerprint", fingerprint_to_hex(F.col("fingerprint"))
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, fingerprint, fingerprint_hex in rows:
        assert (
            fingerprint
            == compute_text_signatures(pa.array([text or ""]), 16)[0].tolist()
        )
        assert any(fingerprint) == bool((text or "").strip())
        assert fingerprint_hex == "".join(
            f"{sample % 2**32:08x}" for sample in fingerprint
        )


def test_fingerprint_similarity_compares_two_columns(spark):
    long_text = make_prose(1, 20_000)
    pairs = [
        (1, "a b", "B  a"),
        (2, "a", "b"),
        (3, None, ""),
        (4, "", "a"),
        (5, long_text, f"{long_text} {make_prose(2, 20_000, 'lo')}"),
    ]
    fingerprinted_df = with_fingerprints(
        spark.createDataFrame(pairs, "id int, old string, new string"),
        {"old": "a", "new": "b"},
    )
    scores = dict(
        collect_rows(
            fingerprinted_df.select(
                "id", fingerprint_similarity(F.col("a"), F.col("b"))
            )
        )
    )
    assert scores == {1: 1, 2: 0, 3: 1, 4: 0, 5: pytest.approx(0.5, abs=0.15)}


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
