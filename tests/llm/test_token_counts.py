import random
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm import queries, token_counts, transducer
from claimlake.llm.token_counts import count_tokens, with_token_counts
from claimlake.llm.transducer import CountingTransducer
from claimlake.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    read_stored_rows,
)
from tests.support import row_multiset, explain_plan, collect_rows

VOCABULARY = "byte_bpe_50k.json"


@cache
def machine() -> CountingTransducer:
    return CountingTransducer(Path(resolve_tokenizer_path(VOCABULARY)).read_bytes())


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))


def reference_token_counts(texts):
    return [
        len(library().encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_counts_match_reference_tokenizer(spark, corpus):
    rows = read_stored_rows(corpus, "documents", "doc_id", "text")
    counts = reference_token_counts(text for _, text in rows)
    expected = [
        (doc_id, len((text or "").encode()), count, count > 1_024)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert row_multiset(queries.document_token_counts(spark, corpus)) == Counter(
        expected
    )


FRAGMENTS = [
    *" \n\t\xa0'sdtmrevla1.é漢😀",
    "  ",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|endof",
    "|>",
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([1, 2, 7, 64]),
)
def test_counts_are_independent_of_chunk_boundaries(texts, chunk_chars):
    assert count_tokens(
        machine(), texts, chunk_chars
    ).tolist() == reference_token_counts(texts)


def test_state_propagates_through_words_spanning_many_chunks():
    rng = random.Random(1)
    texts = [
        prefix + unit * 3_001
        for unit in ("a", "ab", "-", "=-", " ", "\n", "0", "ÃÂ", "漢")
        for prefix in ("", "x")
    ]
    texts += [
        "".join(rng.choices("ACGT", k=20_000)),
        make_prose(1, 3_000).replace(" ", ""),
    ]
    assert count_tokens(machine(), texts, 37).tolist() == reference_token_counts(texts)


def test_long_repeated_character_runs_converge_in_few_passes(monkeypatch):
    passes, original_run = [], token_counts._run
    monkeypatch.setattr(
        token_counts, "_run", lambda *args: passes.append(1) or original_run(*args)
    )
    texts = ["-" * 100_000, "x" + "a" * 100_001, "ab " + "=" * 100_003]
    assert count_tokens(machine(), texts, 192).tolist() == reference_token_counts(texts)
    assert len(passes) < 20


def test_character_classes_match_reference_across_unicode_planes():
    characters = [
        chr(code_point)
        for code_point in (
            *range(0x300),
            *range(0x300, 0xD800, 41),
            *range(0xE000, 0x110000, 997),
        )
    ]
    texts = [f"a{char}b 1{char}2 .{char}, {char}{char} " for char in characters]
    assert count_tokens(machine(), texts, 8).tolist() == reference_token_counts(texts)


def test_transition_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    for text in EDGE_CASE_TEXTS[1:]:
        assert count_tokens(machine(), [text], 16).tolist() == reference_token_counts(
            [text]
        )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        CountingTransducer(
            Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes()
        )


def test_conflicting_columns_are_replaced_and_filter_does_not_duplicate_udf(spark):
    documents_df = make_documents_df(spark, [(1, "two words")]).select(
        "text", *(F.lit("x").alias(name) for name in ("N_TOKENS", "a.b"))
    )
    counts_df = with_token_counts(
        documents_df, resolve_tokenizer_path(VOCABULARY)
    ).filter("n_tokens > 0")
    assert collect_rows(counts_df) == [("two words", 2, "x", 9)]
    assert explain_plan(counts_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(counts_df)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    counts_df = with_token_counts(invalid_utf8_df, resolve_tokenizer_path(VOCABULARY))
    assert collect_rows(counts_df, "n_tokens") == [
        tuple(reference_token_counts(["a\ufffdb"]))
    ]
