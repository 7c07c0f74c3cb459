"""Queries that apply each operator to a folder of Parquet corpus tables: ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from claimlake.llm.language import fit_language_model, with_language
from claimlake.llm.line_dedup import remove_duplicate_lines
from claimlake.llm.main_text import with_main_text
from claimlake.llm.packing import pack_pieces
from claimlake.llm.quality import fit_quality_model, with_quality
from claimlake.llm.sentence_pieces import with_pieces
from claimlake.llm.simhash import find_near_duplicates
from claimlake.llm.token_counts import with_token_counts
from claimlake.llm.token_pieces import tokenize_into_pieces
from claimlake.llm.vocabularies import resolve_tokenizer_path
from claimlake.runtime.sizes import bytes_per_scan_task, input_bytes

SEQUENCE_TOKENS = 2_048
END_ID = 0
CONTEXT_TOKENS = 1_024
GOOD_QUALITY = 0.7

# DuckDB SQL equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH exact_duplicate_groups AS (
    SELECT doc_id,
           first(doc_id) OVER ranked AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size,
           row_number() OVER ranked = 1 AS kept,
           sha256(bare) AS text_sha256
    FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
    WINDOW ranked AS (PARTITION BY bare ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
)
SELECT * FROM exact_duplicate_groups"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. The operators are CPU-bound, so repartition input that a single task might scan."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    is_single_task = (
        input_bytes(df) in bytes_per_scan_task(spark) and len(df.inputFiles()) == 1
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_single_task else df
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def build_sequence_layout(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizers),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("packed_ids")).drop("packed_ids"),
        SEQUENCE_TOKENS,
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, returning one row per piece."""
    return build_sequence_layout(read_table(spark, folder, "documents"), tokenizers)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    predictions = with_language(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    digest = F.sha2(remove_whitespace(F.col("text")), 256)
    groups = find_exact_duplicates(
        read_table(spark, folder, "documents").withColumn("digest", digest),
        carry=["digest"],
    )
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and report which were removed."""
    deduplicated = remove_duplicate_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed"), "removed_lines"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    token_counts = with_token_counts(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizers),
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_round_trips(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and the number of bytes the pieces span."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)
    return with_pieces(
        read_table(spark, folder, "documents"), model_path, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("ends", -1) - F.element_at("starts", 1))
        .cast("long")
        .alias("spanned_bytes"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by nearest neighbours, holding out one of four folds of the labels."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = in_fold(4, 2)
    scored = with_quality(
        documents, fit_quality_model(documents, labels.filter(~held_out))
    )
    predicted_label = (F.col("score") >= GOOD_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )
