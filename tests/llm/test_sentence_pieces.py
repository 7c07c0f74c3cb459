import hashlib
import struct
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from claimlake.llm import queries
from claimlake.llm.sentence_pieces import (
    SentencePieceCodec,
    with_decoded_text,
    with_pieces,
)
from claimlake.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_stored_rows
from tests.support import row_multiset, collect_rows

MODEL = "piece_bpe_32k.model"


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


@cache
def models(rule=None, dummy_prefix=True, squeeze=False, unigram=False):
    """Return the codec and reference processor, optionally overriding normalisation, whitespace rules or model type."""
    model = Path(resolve_tokenizer_path(MODEL)).read_bytes()
    if rule:
        normalizer_spec = SentencePieceNormalizer(
            rule_name=rule
        ).serialized_normalizer_spec()
        normalizer_spec += bytes([0x18, dummy_prefix, 0x20, squeeze, 0x28, True])
        model += b"\x1a" + encode_varint(len(normalizer_spec)) + normalizer_spec
    if unigram:
        model += bytes([0x12, 2, 0x18, 1])
    return SentencePieceCodec(model), SentencePieceProcessor(model_proto=model)


def test_ids_and_decoded_text_match_sentencepiece(spark, corpus):
    _, processor = models()

    def build_expected_row(doc_id, text):
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            len((text or "").encode()),
        )

    expected = [
        build_expected_row(*row)
        for row in read_stored_rows(corpus, "documents", "doc_id", "text")
    ]
    assert row_multiset(queries.piece_round_trips(spark, corpus)) == Counter(expected)


def test_spans_cover_original_bytes_contiguously(spark):
    encoded_df = with_pieces(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumn("ids", F.lit("clash")),
        resolve_tokenizer_path(MODEL),
    )
    for text, ids, starts, ends in collect_rows(
        encoded_df, "text", "ids", "starts", "ends"
    ):
        text_bytes = (text or "").encode()
        assert len(ids) == len(starts) and starts[1:] == ends[:-1]
        assert "".join(
            text_bytes[start:end].decode() for start, end in zip(starts, ends)
        ) == (text or "")


FRAGMENTS = [
    *" \t\n\0aeA▁ﬁ½ｶ\uff9e㍿¨\u0323\u0301\u200b\u3000\xa0각😀",
    "  ",
    "the",
    "ﷺ",
]


@pytest.mark.parametrize(
    "rules",
    [
        (),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc", False, True, True),
    ],
    ids=str,
)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_ids_and_spans_match_sentencepiece_across_normalisation_rules(rules, text):
    codec, processor = models(*rules)
    ((ids, starts, ends),) = codec.encode([text.encode()], add_ends=False)
    expected = processor.encode_as_offset_mapping(text)
    assert ids.tolist() == expected["ids"]
    assert list(zip(starts, ends)) == [
        tuple(len(text[:offset].encode()) for offset in span)
        for span in expected["offsets"]
    ]


def test_normalised_token_spans_map_to_original_text():
    codec, processor = models("nmt_nfkc", True, True)
    text_bytes = "  ﬁne   ｃａｔ".encode()
    ((ids, starts, ends),) = codec.encode([text_bytes], add_ends=False)
    assert processor.id_to_piece(ids.tolist()) == ["▁fine", "▁cat"]
    assert [text_bytes[start:end].decode() for start, end in zip(starts, ends)] == [
        "ﬁne",
        "   ｃａｔ",
    ]


def test_decodes_packed_ids_without_source_text(spark):
    path = resolve_tokenizer_path(MODEL)
    encoded_df = with_pieces(
        make_documents_df(spark, [(1, " héllo\n😀")]), path, add_ends=False
    ).select("doc_id", "packed_ids")
    edge_cases_df = spark.createDataFrame(
        [(2, None), (3, b"abc"), (4, struct.pack("<I", 2**31))],
        encoded_df.schema.toNullable(),
    )
    decoded_df = with_decoded_text(encoded_df.union(edge_cases_df), path)
    assert dict(collect_rows(decoded_df, "doc_id", "decoded")) == {
        1: " héllo\n😀",
        2: "",
        3: None,
        4: None,
    }
