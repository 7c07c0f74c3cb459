"""Score document quality by k-nearest-neighbour voting in a latent semantic space.

A text's terms are its words, word shapes, shape bigrams, and indicators for repeated words and
bigrams, since form identifies low-quality text better than vocabulary does. Terms are hashed and
weighted by inverse document frequency (IDF) over the whole corpus, and a truncated singular value
decomposition of the labelled sample reduces them to a few dimensions (Deerwester et al., "Indexing
by Latent Semantic Analysis", 1990). Every document is compared with every labelled vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import quoted
from claimlake.llm.arrays import (
    categories,
    to_code_points,
    to_list_array,
    mix64,
    offsets_to_run_ids,
    split_words,
    hash_texts,
)
from claimlake.llm.sampling import balanced_sample
from claimlake.llm.tasks import (
    Batches,
    map_batches,
    iter_slices,
    text_of,
    with_computed_columns,
)

# Fallback score for a text with no similar labelled examples.
NEUTRAL_SCORE = 0.5

_WORD_TERMS = 2_048
_SHAPE_TERMS = 1_024
_SAME_AS_PREVIOUS, _PAIR_SEEN_BEFORE, _TERMS = range(
    _WORD_TERMS + _SHAPE_TERMS, _WORD_TERMS + _SHAPE_TERMS + 3
)

# Number of labelled vectors per matrix multiplication with a slice of documents.
_BLOCK = 2_048


@dataclass(frozen=True)
class QualityModel:
    """IDF weights, the latent space projection, and the unit vectors and labels of the training texts."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector, or a zero vector if it has no words."""
        return _l2_normalize(
            (np.sqrt(_count_terms(texts)) * self.rarity) @ self.projection
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest neighbours, including ties at the cutoff."""
        blocks = [
            slice(start, start + _BLOCK) for start in range(0, len(self.labels), _BLOCK)
        ]
        similarities = np.empty((len(vectors), len(self.labels)))
        for block in blocks:
            similarities[:, block] = vectors @ self.vectors[block].T
        if len(self.labels) > neighbours:
            cutoff = np.partition(similarities, -neighbours, axis=1)[:, [-neighbours]]
            similarities[similarities < cutoff - 1e-12] = 0
        similarities[similarities < 1e-9] = 0
        total_weight = similarities.sum(axis=1)
        scores = np.divide(
            similarities @ self.labels,
            total_weight,
            out=np.full(len(vectors), NEUTRAL_SCORE),
            where=total_weight > 0,
        )
        return scores.round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4_000,
    dimensions: int = 48,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Compute IDF over all ``documents`` and embed the texts for at most ``max_rows`` rows of ``labels``.

    Each labelled text is collected as 6 KB of term counts, and the model takes about 3 MB. Labels
    other than 0 and 1, null ids and texts without words are ignored. An id with both labels votes
    for both, and an id with several texts uses the lexicographically greatest one.
    """
    doc_id = F.col(quoted(id_column)).alias("id")
    label = F.col(quoted(label_column))
    texts = documents.select(doc_id, text_of(text_column).alias("text"))
    idf = _compute_idf(texts.select("text"))

    valid_labels = labels.select(doc_id, label.cast("double").alias("label")).filter(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    sampled = texts.join(
        F.broadcast(balanced_sample(valid_labels, "label", max_rows)), "id"
    )
    examples = sampled.groupBy("draw", "id", "label").agg(F.max("text").alias("text"))
    features = with_computed_columns(
        examples, _pack_term_counts, "terms binary", F.col("text")
    )
    table = (
        features.select("draw", "label", "terms")
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )

    terms = np.frombuffer(
        b"".join(table["terms"].to_pylist()), dtype=np.float16
    ).reshape(-1, _TERMS)
    has_words = terms.any(axis=1)
    tfidf = _l2_normalize(terms[has_words] * idf.astype(np.float32))
    projection = _randomized_svd(tfidf, dimensions)
    vectors = _l2_normalize((tfidf @ projection).astype(float))
    return QualityModel(
        idf, projection.astype(float), vectors, table["label"].to_numpy()[has_words]
    )


def with_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    neighbours: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, from 0 to 1: the similarity-weighted fraction of the text's nearest neighbours with label 1.

    Scoring uses the full text and no other column. Null or empty texts score ``NEUTRAL_SCORE``, as do all
    texts if the model was fitted without labels. All neighbours tied at the cutoff vote. All rows are
    preserved, an existing ``score`` column is replaced, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            broadcast_model.value.vote(broadcast_model.value.embed(texts), neighbours)
        ]

    return with_computed_columns(
        documents, score_batch, "score double", text_of(text_column)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


@cache
def _build_character_shapes() -> np.ndarray:
    """Map uppercase letters to ``A``, other letters to ``a``, digits to ``0`` and any other character to itself."""
    major_categories = categories().astype("S1")
    shapes = np.arange(len(categories()), dtype=np.uint32)
    shapes[(major_categories == b"L") | (major_categories == b"M")] = ord("a")
    shapes[categories() == b"Lu"] = ord("A")
    shapes[major_categories == b"N"] = ord("0")
    return shapes


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the shapes of each word's first and last characters."""
    codes, _ = to_code_points(
        [pc.binary_join(to_list_array(words, [0, len(words)]), "")[0].as_py(), " "]
    )
    lengths = pc.utf8_length(words).to_numpy()
    ends = np.cumsum(lengths)
    first, last = (
        _build_character_shapes()[codes[pos]].astype(np.uint64)
        for pos in (ends - lengths, ends - 1)
    )
    return mix64(first << 32 | last)


def _count_terms(texts: pa.Array) -> np.ndarray:
    """Build the document-term matrix of hashed term counts."""
    tokens = split_words(texts)
    words = hash_texts(tokens.distinct)[tokens.indices]
    shapes = _hash_word_shapes(tokens.distinct)[tokens.indices]
    text_ids = offsets_to_run_ids(tokens.offsets)
    bigram_ends = 1 + np.flatnonzero(text_ids[1:] == text_ids[:-1])
    shape_bigrams = mix64(shapes[bigram_ends - 1] * np.uint64(3) + shapes[bigram_ends])
    word_bigrams = mix64(words[bigram_ends - 1] * np.uint64(3) + words[bigram_ends])
    word_bigrams = np.sort(
        text_ids[bigram_ends] << 40 | (word_bigrams >> 24).astype(np.int64)
    )

    def to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        return (hashes >> 32).astype(np.int64) * num_buckets >> 32

    flat_indices = [
        text_ids * _TERMS + to_buckets(words, _WORD_TERMS),
        text_ids * _TERMS + to_buckets(shapes, _SHAPE_TERMS) + _WORD_TERMS,
        text_ids[bigram_ends] * _TERMS
        + to_buckets(shape_bigrams, _SHAPE_TERMS)
        + _WORD_TERMS,
        text_ids[bigram_ends[words[bigram_ends] == words[bigram_ends - 1]]] * _TERMS
        + _SAME_AS_PREVIOUS,
        (word_bigrams[1:][word_bigrams[1:] == word_bigrams[:-1]] >> 40) * _TERMS
        + _PAIR_SEEN_BEFORE,
    ]
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _TERMS
    ).reshape(-1, _TERMS)


def _pack_term_counts(texts: pa.Array) -> list[list[bytes]]:
    return [[row.tobytes() for row in np.sqrt(_count_terms(texts)).astype(np.float16)]]


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every term, pre-aggregating within each task."""

    def count_doc_frequencies(batches: Batches) -> Iterator[tuple]:
        totals = np.zeros(_TERMS + 1, dtype=np.int64)
        for batch in batches:
            totals[-1] += batch.num_rows
            for chunk in iter_slices([batch["text"]]):
                totals[:-1] += np.count_nonzero(
                    _count_terms(batch["text"][chunk]), axis=0
                )
        yield np.arange(len(totals)), totals

    totals = np.zeros(_TERMS + 1)
    for term, count in (
        map_batches(texts, count_doc_frequencies, "term long, count long")
        .groupBy("term")
        .sum("count")
        .collect()
    ):
        totals[term] = count
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _randomized_svd(matrix: np.ndarray, count: int) -> np.ndarray:
    """Compute the top ``count`` right singular vectors by randomized SVD (Halko, Martinsson and Tropp, 2011)."""
    if not len(matrix):
        return np.zeros((_TERMS, 1), dtype=np.float32)
    basis = np.random.default_rng(0).standard_normal(
        (_TERMS, count + 10), dtype=np.float32
    )
    for _ in range(3):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:count].T
