import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlake.llm.queries import read_table
from claimlake.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    make_near_duplicate,
    make_prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import collect_rows

NOTICE = make_prose(999, 20)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus of 90 clean documents, 30 synthetic spam documents and a test case for each stage."""
    clean_rows = [
        (doc_id, make_prose(doc_id, 80, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 30)
    ]
    spam_rows = [
        (100 + doc_id, text.upper().replace(" ", "!! "), language)
        for doc_id, text, language in clean_rows[:30]
    ]
    stage_cases = [
        (200, "1234 5678", "ka"),
        (201, f"{NOTICE}\n{make_prose(201, 80)}", "ka"),
        (202, f"{make_prose(202, 80)}\n{NOTICE}!", "ka"),
        (203, make_near_duplicate(clean_rows[0][1], 1), "ka"),
        (204, clean_rows[3][1].replace(". ", ".\n"), "ka"),
    ]
    labels = [(row[0], 1) for row in clean_rows[:60]] + [
        (row[0], 0) for row in spam_rows[:20]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=clean_rows + spam_rows + stage_cases,
        labels=labels,
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, planted):
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("score", "accepted", "kept", "removed_lines", "others", "a.b")
    }
    documents_df, removed_ids = (
        read_table(spark, planted, "documents").withColumns(conflicting_columns),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, documents_df, planted))
        assert output_df.dtypes == documents_df.dtypes
        removed_ids[name], documents_df = {
            doc_id
            for (doc_id,) in collect_rows(
                documents_df.select("doc_id").subtract(output_df.select("doc_id"))
            )
        }, output_df
    assert removed_ids == {
        "language_id": {200},
        "quality_classifier": set(range(100, 130)),
        "line_dedup": {203},
        "simhash_near_dedup": {204},
    }
    assert collect_rows(documents_df.filter("doc_id = 202")) == [
        (202, make_prose(202, 80), "ka", None, len(make_prose(202, 80)), *["mine"] * 6)
    ]


def test_packed_sample_excludes_low_quality_documents(spark, sample):
    packed_doc_ids = {
        doc_id
        for (doc_id,) in collect_rows(corpus_pipeline.run(spark, sample), "doc_id")
    }
    labels = read_stored_rows(sample, "labels", "doc_id", "quality")
    assert not any(doc_id in packed_doc_ids for doc_id, label in labels if label == 0)
    assert sum(doc_id in packed_doc_ids for doc_id, _ in labels) > 0.85 * sum(
        label for _, label in labels
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage):
    corpus_dir = write_corpus(
        tmp_path, labels=[(101, 1), (102, 1), (0, None), (None, 0)]
    )
    output_df = stage(
        spark,
        make_documents_df(spark, [(*row, "ka") for row in EDGE_CASE_ROWS]),
        corpus_dir,
    )
    assert {(100,), (101,), (102,), (None,)} <= set(collect_rows(output_df, "doc_id"))


def test_filters_keep_all_rows_without_training_labels(spark, odd_corpus):
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(
            spark, read_table(spark, odd_corpus, "documents"), odd_corpus
        ).count() == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
