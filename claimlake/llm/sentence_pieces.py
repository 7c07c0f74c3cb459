"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalised here using the model's precompiled character map, which records the source offset
of every byte. The model then tokenizes the normalised text with its own normaliser disabled, and
the piece boundaries are mapped back through that alignment.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimlake.functions.cells import quoted
from claimlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    collect_nonempty_words,
)
from claimlake.llm.character_map import SPACE_SYMBOL, Normalizer
from claimlake.llm.tasks import text_of, with_computed_columns
from claimlake.llm.token_ids import ID_BYTES, PackedEncoder, pack_ids
from claimlake.llm.vocabularies import make_executor_loader

# Protobuf field numbers in the model file, for ModelProto, TrainerSpec and NormalizerSpec respectively.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _USER_SYMBOL, _BYTE_FALLBACK = 3, 24, 31, 35
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5

_BPE_MODEL_TYPE = 2

# Appending this to a serialized model overrides its normaliser with an empty map and disables all three options.
_NO_NORMALIZER = bytes.fromhex("1a08 1200 1800 2000 2800")

_SLICE_BYTES = 2 << 20


def with_pieces(
    documents: DataFrame,
    model_path: str,
    *,
    add_ends: bool = True,
    decode: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, adding ``ids``, their binary form ``packed_ids``, and the offsets ``starts`` and ``ends``.

    Piece ``i`` covers bytes ``starts[i]:ends[i]`` of the UTF-8 text. Spans never split a character:
    if one character yields several pieces, the last gets the span and the others get empty spans,
    as do the BOS and EOS ids added by ``add_ends``. With ``decode``, the ids are also decoded into
    a ``decoded`` column in the same pass.

    Null text is treated as empty and has no pieces of its own. Long texts are not truncated. All rows
    are preserved, existing output columns are overwritten, and empty input gives empty output.
    """
    get_codec = make_executor_loader(
        documents.sparkSession, model_path, SentencePieceCodec
    )

    def encode_batch(texts: pa.Array) -> list:
        encoded = list(
            get_codec().encode(texts.cast(pa.large_binary()).to_pylist(), add_ends)
        )
        offsets = lengths_to_offsets([len(ids) for ids, _, _ in encoded])
        ids, starts, ends = (
            np.concatenate(column, dtype=np.int32) for column in zip(*encoded)
        )
        results = [
            *(to_list_array(values, offsets) for values in (ids, starts, ends)),
            pack_ids(ids, offsets),
        ]
        if decode:
            results.append(
                [
                    get_codec().decode(ids[start:stop])
                    for start, stop in pairwise(offsets)
                ]
            )
        return results

    schema = (
        "ids array<int>, starts array<int>, ends array<int>, packed_ids binary"
        + ", decoded string" * decode
    )
    return with_computed_columns(
        documents, encode_batch, schema, text_of(text_column), slice_bytes=_SLICE_BYTES
    )


def with_decoded_text(
    df: DataFrame, model_path: str, *, ids_column: str = "packed_ids"
) -> DataFrame:
    """Decode a column of packed ids into a ``decoded`` text column.

    Null decodes to an empty string. A value that is not a valid id sequence for this model decodes to null.
    All rows are preserved, an existing ``decoded`` column is overwritten, and empty input gives empty output.
    """
    get_codec = make_executor_loader(df.sparkSession, model_path, SentencePieceCodec)

    def decode(packed: bytes) -> str | None:
        return (
            None
            if len(packed) % ID_BYTES
            else get_codec().decode(np.frombuffer(packed, dtype="<u4"))
        )

    packed_ids = F.coalesce(F.col(quoted(ids_column)), F.lit(b""))
    return with_computed_columns(
        df,
        lambda values: [list(map(decode, values.to_pylist()))],
        "decoded string",
        packed_ids,
    )


class SentencePieceCodec:
    """Worker-side encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        trainer_spec, normalizer_spec = (
            list(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field, value in _iter_protobuf_fields(model)
                        if field == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        user_symbols = [value for field, value in trainer_spec if field == _USER_SYMBOL]
        trainer_spec, normalizer_spec = dict(trainer_spec), dict(normalizer_spec)
        options = (
            bool(normalizer_spec.get(field, True))
            for field in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
        )
        self._normalizer = Normalizer(
            normalizer_spec.get(_CHARACTER_MAP, b""), *options
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or any(
            map(self._normalizer.alters, user_symbols)
        ):
            raise ValueError(
                "models that put spaces after words, or shield symbols from normalising, are not supported"
            )

        self._decoder = SentencePieceProcessor(model_proto=model)
        self._cutter = tokenizer = SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZER
        )
        self._encoder = PackedEncoder(
            lambda texts: tokenizer.encode(texts, num_threads=1)
        )
        pieces = [
            tokenizer.id_to_piece(i).encode() for i in range(tokenizer.get_piece_size())
        ]
        self._widths = np.array(
            [
                1 if tokenizer.is_byte(i) else len(piece)
                for i, piece in enumerate(pieces)
            ]
        )
        is_byte_fallback_bpe = trainer_spec.get(
            _MODEL_TYPE
        ) == _BPE_MODEL_TYPE and trainer_spec.get(_BYTE_FALLBACK)
        crosses_words = any(
            b" " in _mark_word_boundaries(piece)[1:] for piece in pieces
        )
        self._by_word = (
            is_byte_fallback_bpe
            and self._normalizer.escape_spaces
            and not crosses_words
        )

    def encode(
        self, texts: Sequence[bytes], add_ends: bool = True
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the piece ids and their start and end byte offsets for each UTF-8 text."""
        normalized, source_offsets = zip(*map(self._normalizer.normalize, texts))
        if self._by_word:
            packed = self._encoder.by_word(
                collect_nonempty_words(
                    pc.split_pattern(
                        pa.array(list(map(_mark_word_boundaries, normalized))), " "
                    )
                )
            )
        else:
            packed = self._encoder.whole(pa.array(normalized))
        for row in zip(packed.to_pylist(), normalized, source_offsets):
            yield self._project(*row, add_ends)

    def _project(
        self,
        packed: bytes,
        normalized: bytes,
        source_offsets: np.ndarray,
        add_ends: bool,
    ) -> tuple[np.ndarray, ...]:
        ids = np.frombuffer(packed, dtype="<i4")
        widths = self._widths[ids]
        if len(unk_indices := np.flatnonzero(ids == self._cutter.unk_id())):
            surface_forms = self._cutter.encode(normalized.decode(), out_type=str)
            widths[unk_indices] = [len(surface_forms[i].encode()) for i in unk_indices]
        bounds = source_offsets[lengths_to_offsets(widths)]
        if add_ends:
            ids = np.concatenate(
                [[self._cutter.bos_id()], ids, [self._cutter.eos_id()]]
            )
            bounds = np.concatenate([bounds[:1], bounds, bounds[-1:]])
        return ids, bounds[:-1], bounds[1:]

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode ids to text, or return None if any id is out of vocabulary."""
        return (
            self._decoder.decode(ids.tolist()) or ""
            if (ids < len(self._widths)).all()
            else None
        )


def _mark_word_boundaries(normalized: bytes) -> bytes:
    """Insert an ASCII space, which never occurs in normalised text, before each run of space symbols."""
    return normalized.replace(SPACE_SYMBOL, b" " + SPACE_SYMBOL).replace(
        SPACE_SYMBOL + b" ", SPACE_SYMBOL
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field, message[offset - size : offset]
