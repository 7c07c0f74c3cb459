import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlake.llm import quality, queries
from claimlake.llm.quality import (
    NEUTRAL_SCORE,
    QualityModel,
    fit_quality_model,
    with_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import row_multiset, collect_rows


def make_spam(seed, num_words=60):
    """Generate synthetic spam: uppercase text with exclamation marks, or a single repeated word."""
    text = make_prose(seed, num_words)
    return (
        text.upper().replace(" ", "!! ")
        if seed % 2
        else " ".join(text.split()[:1] * num_words)
    )


DOCUMENTS = [
    (doc_id, make_prose(doc_id, 60) if doc_id % 3 else make_spam(doc_id))
    for doc_id in range(150)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (999, 0), (500, 0)]
    return fit_quality_model(
        make_documents_df(spark, [*DOCUMENTS, (500, None)]),
        make_labels_df(spark, LABELS + edge_case_labels),
    )


def test_classifies_held_out_documents(spark, sample):
    true_labels = dict(read_stored_rows(sample, "labels", "doc_id", "quality"))
    rows = collect_rows(queries.document_quality(spark, sample))
    assert len(rows) == len(read_stored_rows(sample, "documents", "doc_id"))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.7)
        for doc_id, held_out, score, predicted in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and true_labels.get(row[0]) == label
                ]
            )
            > 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in LABELS
    ]
    original_dir = write_corpus(tmp_path / "a", documents=DOCUMENTS, labels=LABELS)
    mislabelled_dir = write_corpus(
        tmp_path / "b", documents=DOCUMENTS[::-1], labels=flipped_labels
    )
    assert row_multiset(queries.document_quality(spark, original_dir)) == row_multiset(
        queries.document_quality(spark, mislabelled_dir)
    )


def test_training_uses_only_valid_labels_and_respects_max_rows(spark, model):
    assert sorted(model.labels) == sorted(label for _, label in LABELS)
    assert (
        0
        < len(
            fit_quality_model(
                make_documents_df(spark, DOCUMENTS),
                make_labels_df(spark, LABELS),
                max_rows=20,
            ).labels
        )
        <= 20
    )


def test_blockwise_knn_vote_matches_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "_BLOCK", 16)
    vectors = np.random.default_rng(0).normal(size=(130, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    train_vectors = vectors[:100]
    query_vectors = vectors[100:]
    labels = np.arange(100) % 2
    nearest = [
        sorted(zip(train_vectors @ vector, labels))[-5:] for vector in query_vectors
    ]
    expected = [
        sum(cosine * label for cosine, label in votes)
        / sum(cosine for cosine, _ in votes)
        for votes in nearest
    ]
    np.testing.assert_allclose(
        QualityModel(None, None, train_vectors, labels).vote(query_vectors, 5),
        expected,
        atol=1e-8,
    )


def test_vote_includes_all_ties_for_kth_neighbour():
    tied_model = QualityModel(
        None, None, np.array([[1.0, 0.0]] * 4), np.array([1, 0, 0, 0])
    )
    assert tied_model.vote(np.array([[1.0, 0.0], [-1.0, 0.0]]), 1).tolist() == [
        0.25,
        NEUTRAL_SCORE,
    ]


def test_prediction_uses_full_text(model):
    texts = pa.array(
        [
            f"{make_prose(1, 300)} {make_spam(1, 9_000)}",
            f"{make_spam(1, 20)} {make_prose(1, 9_000)}",
        ]
    )
    assert (model.vote(model.embed(texts), 5) >= 0.7).tolist() == [False, True]


def test_all_edge_case_rows_get_scores(spark, model):
    scored_rows = collect_rows(
        with_quality(
            make_documents_df(spark, EDGE_CASE_ROWS).withColumn("score", F.lit("x")),
            model,
        ),
        "text",
        "score",
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and ((text or "").strip() or score == NEUTRAL_SCORE)
        for text, score in scored_rows
    )


def test_score_is_neutral_without_labels(spark, odd_corpus, empty_corpus):
    assert row_multiset(
        queries.document_quality(spark, odd_corpus), "score", "predicted"
    ) == {(NEUTRAL_SCORE, 0): len(EDGE_CASE_ROWS)}
    assert queries.document_quality(spark, empty_corpus).collect() == []
