import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlake.llm import queries
from claimlake.llm.language import fit_language_model, with_language
from claimlake.llm.sampling import balanced_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    make_prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import row_multiset, collect_rows

LABELLED_DOCUMENTS = [
    (doc_id, make_prose(doc_id, 60, language), language)
    for doc_id, language in enumerate([*SYLLABLES] * 60)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(
            spark, [*LABELLED_DOCUMENTS, (900, "unlabelled", None), (901, None, "xx")]
        )
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    true_labels = dict(read_stored_rows(sample, "documents", "doc_id", "lang"))
    rows = collect_rows(queries.document_languages(spark, sample))
    assert len(rows) == len(true_labels)
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, held_out, _, score, _ in rows
    )
    assert (
        np.mean(
            [
                language == true_labels[doc_id] and accepted
                for doc_id, held_out, language, _, accepted in rows
                if held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    mislabelled_rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else language)
        for doc_id, text, language in LABELLED_DOCUMENTS
    ]
    original_dir, mislabelled_dir = (
        write_corpus(tmp_path / name, documents=rows)
        for name, rows in (("a", LABELLED_DOCUMENTS), ("b", mislabelled_rows[::-1]))
    )
    assert row_multiset(
        queries.document_languages(spark, original_dir)
    ) == row_multiset(queries.document_languages(spark, mislabelled_dir))


def test_prediction_uses_full_text(model):
    languages, _, accepted = model.predict(
        pa.array([f"{make_prose(1, 40, 'ka')} {make_prose(1, 5_000, 'lo')}"])
    )
    assert languages.tolist() == ["lo"] and accepted.all()


def test_unknown_language_gets_prediction_but_is_rejected(model):
    unknown_texts = [
        "Это выдуманное предложение на совсем другом языке.",
        "これは別の言語で書かれた作り物の文です。",
    ]
    languages, _, accepted = model.predict(pa.array(unknown_texts))
    assert set(languages) <= set(SYLLABLES) and not accepted.any()


def test_single_word_scores_are_calibrated(spark, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text", "lang")
    trained_model = fit_language_model(make_documents_df(spark, rows[::2]))
    words = [
        (word, language)
        for _, text, language in rows[1::2]
        for word in text.split()[-4:]
        if word.isalpha()
    ]
    languages, scores, accepted = trained_model.predict(
        pa.array([word for word, _ in words])
    )
    is_correct = languages == np.array([language for _, language in words])
    assert abs(scores.mean() - is_correct.mean()) < 0.1
    assert is_correct[accepted].mean() > 0.85 and is_correct[~accepted].mean() < 0.7


def test_all_edge_case_rows_get_predictions(spark, model):
    rows = [*EDGE_CASE_ROWS, (200, "123 !? ½ \u0301")]
    predictions_df = with_language(
        make_documents_df(spark, rows).withColumn("score", F.lit("clash")), model
    )
    results = collect_rows(predictions_df, "text", "lang_pred", "score", "accepted")
    assert len(results) == len(rows)
    for text, language, score, accepted in results:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 1 / 3 - 1e-6 <= score <= 1
        else:
            assert (language, score, accepted) == ("und", 0, False)


def test_language_is_undetermined_without_labels(spark, odd_corpus, empty_corpus):
    assert row_multiset(queries.document_languages(spark, odd_corpus), "lang_pred") == {
        ("und",): len(EDGE_CASE_ROWS)
    }
    assert queries.document_languages(spark, empty_corpus).collect() == []


def test_fits_model_on_single_labelled_document(spark):
    single_doc_model = fit_language_model(
        make_documents_df(spark, LABELLED_DOCUMENTS[:1])
    )
    assert [
        column.tolist() for column in single_doc_model.predict(pa.array(["anything"]))
    ] == [["ka"], [1.0], [True]]


def test_balanced_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    df = spark.range(5_000).withColumn(
        "label", F.when(F.col("id") < 10, "rare").when(F.col("id") < 4_000, "common")
    )
    sampled_rows = row_multiset(balanced_sample(df, "label", 100), "id", "label")
    assert (
        70 < len(sampled_rows) <= 100
        and sum(label == "rare" for _, label in sampled_rows) == 10
    )
    assert sampled_rows == row_multiset(
        balanced_sample(df.repartition(7), "label", 100), "id", "label"
    )
