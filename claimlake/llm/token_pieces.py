"""Tokenize documents and split them into pieces that each fit in one training sequence."""

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.functions.cells import quoted
from claimlake.llm.arrays import split_words
from claimlake.llm.tasks import text_of, with_computed_columns
from claimlake.llm.token_ids import ID_BYTES, PackedEncoder
from claimlake.llm.vocabularies import make_executor_loader

_SLICE_BYTES = 4 << 20


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text, append ``eos_id``, and split sequences longer than ``max_length`` from left to right.

    Returns the id column, ``piece`` (zero-based index), ``start`` (token offset within the document),
    ``length`` and ``packed_ids``.

    Null or empty text yields one piece containing only ``eos_id``. Every row yields its own pieces, even
    if its id is null or duplicated. Other columns are dropped, and empty input gives empty output.
    """
    get_encoder = make_executor_loader(documents.sparkSession, tokenizer_path, _encoder)
    texts_df = documents.select(
        F.col(quoted(id_column)).alias("id"), text_of(text_column).alias("text")
    )
    encoded_df = with_computed_columns(
        texts_df,
        lambda texts: [get_encoder()(texts)],
        "ids binary",
        F.col("text"),
        slice_bytes=_SLICE_BYTES,
    )
    with_eos_df = encoded_df.select(
        "id", F.concat("ids", F.lit(eos_id.to_bytes(ID_BYTES, "little"))).alias("ids")
    )
    starts = F.sequence(
        F.lit(0), (F.length("ids") / ID_BYTES).cast("int") - 1, F.lit(max_length)
    )
    packed_ids = F.col("ids").substr(
        F.col("start") * ID_BYTES + 1, F.lit(max_length * ID_BYTES)
    )
    return with_eos_df.select("*", F.posexplode(starts).alias("piece", "start")).select(
        F.col("id").alias(id_column),
        "piece",
        F.col("start").cast("long"),
        (F.length(packed_ids) / ID_BYTES).cast("long").alias("length"),
        packed_ids.alias("packed_ids"),
    )


def _encoder(definition: bytes) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as packed ids from a ``tokenizers`` definition.

    Encodes word by word if the tokenizer uses an end-of-word suffix and drops whitespace.
    """
    # Each task gets one core, but by default the library starts a thread for every core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    encoder = PackedEncoder(encode)
    if getattr(tokenizer.model, "end_of_word_suffix", None) and encode(
        [" \t\n\v\f\r"]
    ) == [[]]:
        return lambda texts: encoder.by_word(split_words(texts))
    return encoder.whole
