"""Language identification with averaged subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): the
character n-grams of a text are hashed to rows of an embedding table, and their average is
classified. It is trained by stochastic gradient descent on a bounded sample. A holdout split is
used to calibrate the probabilities and choose the confidence threshold for rejecting a prediction.
"""

from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import quoted
from claimlake.llm.arrays import (
    categories,
    to_code_points,
    to_list_array,
    mix32,
    lengths_to_offsets,
    run_start_mask,
    hash_windows,
)
from claimlake.llm.sampling import balanced_sample
from claimlake.llm.tasks import text_of, with_computed_columns

UNDETERMINED = "und"

# The embedding table is 16 MB regardless of the training data.
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_NGRAM_SIZES = (1, 2, 3, 4)

# Number of subwords representing each training text, sampled uniformly from the full text.
_SUBWORD_SAMPLE_SIZE = 512

_TRAINING_STEPS = 3_000
_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
# Each batch includes random subwords with uniform targets, so that text in unknown languages scores low.
_NOISE_ROWS = 4
# Subwords sampled per text in each training step, so that the model also learns to classify short texts.
_FRAGMENT_SIZES = (8, 16, 32, 64)

_CALIBRATION_EVERY = 8
_CALIBRATION_SIZES = (4, 8, 16, 32, 128, _SUBWORD_SAMPLE_SIZE)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier trained by ``fit_language_model``.

    The logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + hesitation)``.
    A prediction is accepted if the top language's probability is at least ``threshold``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    hesitation: float = 0.0
    threshold: float = 0.5

    def probabilities(
        self, mean_embeddings: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return calibrated language probabilities from each text's mean embedding and subword count."""
        return _softmax(
            mean_embeddings
            @ self.weights
            * (self.sharpness * sizes / (sizes + self.hesitation))[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and whether it meets the threshold."""
        languages = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        subwords = _extract_subwords(texts)
        sizes = np.array([len(ids) for ids in subwords])
        if self.languages and sizes.any():
            sums = [
                np.ones(len(ids), np.float32) @ self.embeddings.take(ids, axis=0)
                for ids in subwords
            ]
            nonempty = sizes > 0
            probs = self.probabilities(
                np.array(sums, dtype=float)[nonempty] / sizes[nonempty, None],
                sizes[nonempty],
            )
            languages[nonempty] = np.array(self.languages, dtype=object)[
                probs.argmax(axis=1)
            ]
            scores[nonempty] = probs.max(axis=1).round(6)
        return languages, scores, scores >= self.threshold


def fit_language_model(
    labelled: DataFrame,
    *,
    max_rows: int = 8_000,
    precision: float = 0.95,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on at most ``max_rows`` labelled texts, collecting 2 KB per text to the driver.

    The rejection threshold is the lowest value, from 0.5 up, that achieves ``precision`` on
    accepted holdout texts and their fragments. Rows with no label or no letters are ignored;
    if no rows remain, the model predicts undetermined for every text.
    """
    label = F.col(quoted(label_column)).cast("string").alias("label")
    sample = balanced_sample(
        labelled.select(text_of(text_column).alias("text"), label), "label", max_rows
    )
    features = with_computed_columns(
        sample, _sample_subwords, "subwords array<int>, size int", F.col("text")
    )
    table = (
        features.filter("size > 0")
        .drop("text")
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    if not table.num_rows:
        return LanguageModel(
            (), np.empty((0, _EMBEDDING_DIM)), np.empty((_EMBEDDING_DIM, 0))
        )

    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    subwords = (
        table["subwords"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _SUBWORD_SAMPLE_SIZE)
    )
    is_holdout = np.zeros(len(labels), dtype=bool)
    for language in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == language)[
                _CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY
            ]
        ] = True
    model = LanguageModel(
        tuple(languages),
        *_train(subwords[~is_holdout], labels[~is_holdout], len(languages)),
    )
    if not is_holdout.any():
        return model
    return _calibrate(
        model,
        subwords[is_holdout],
        table["size"].to_numpy()[is_holdout],
        labels[is_holdout],
        precision,
    )


def with_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and whether the prediction is ``accepted``.

    Predictions use only the text, without truncation. Null texts and texts without letters get
    ``und`` with score 0 and are rejected; all others get a trained language, with ties broken
    alphabetically. All rows are preserved, output columns overwrite existing columns of the same
    name, and empty input produces empty output.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, accepted boolean"
    return with_computed_columns(
        documents,
        lambda texts: model_bc.value.predict(texts),
        schema,
        text_of(text_column),
    )


@cache
def _letter_and_mark_masks() -> tuple[np.ndarray, np.ndarray]:
    major_categories = categories().astype("S1")
    return major_categories == b"L", major_categories == b"M"


def _extract_subwords(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct subword ids (embedding rows). Separators between words collapse to one space."""
    is_letter, is_mark = _letter_and_mark_masks()
    code_points, offsets = to_code_points(
        [f" {text.lower()} " for text in texts.to_pylist()]
    )
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    in_word = is_letter[code_points] | is_mark[code_points]
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    code_points = np.where(in_word, code_points, ord(" "))[keep_mask]
    ngram_ids = {
        width: hash_windows(code_points, width) >> (32 - _BUCKET_BITS)
        for width in _NGRAM_SIZES
    }

    subwords = []
    for (start, stop), is_valid in zip(pairwise(offsets), has_letter):
        ids = np.sort(
            np.concatenate(
                [
                    ngram_ids[width][start : max(start, stop - width + 1)]
                    for width in ngram_ids
                ]
            )
        )
        subwords.append(ids[run_start_mask(ids) & is_valid])
    return subwords


def _sample_subwords(texts: pa.Array) -> tuple[pa.Array, list[int]]:
    subwords = _extract_subwords(texts)
    shuffled = (
        ids[np.argsort(mix32(ids ^ ids.sum(dtype=np.uint32)))] for ids in subwords
    )
    sampled = np.concatenate(
        [np.resize(ids, _SUBWORD_SAMPLE_SIZE) for ids in shuffled]
    ).astype(np.int32)
    return to_list_array(sampled, np.arange(len(texts) + 1) * _SUBWORD_SAMPLE_SIZE), [
        len(ids) for ids in subwords
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train(
    subwords: np.ndarray, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by stochastic gradient descent, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), dtype=np.float32)
    weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, num_classes)
    ).astype(np.float32)
    one_hot = np.eye(num_classes, dtype=np.float32)
    uniform = np.full((_NOISE_ROWS, num_classes), 1 / num_classes)
    for step in range(_TRAINING_STEPS):
        lr = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        size = _FRAGMENT_SIZES[step % len(_FRAGMENT_SIZES)]
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        fragments = subwords[
            batch[:, None], rng.integers(_SUBWORD_SAMPLE_SIZE, size=(_BATCH_SIZE, size))
        ]
        subword_ids = np.concatenate(
            [fragments, rng.integers(len(embeddings), size=(_NOISE_ROWS, size))]
        )
        mean_embeddings = embeddings.take(subword_ids.T, axis=0).mean(axis=0)
        errors = _softmax(mean_embeddings @ weights) - np.concatenate(
            [one_hot[labels[batch]], uniform], dtype=np.float32
        )
        flat_indices = (
            subword_ids[:, :, None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        ).ravel()
        np.subtract.at(
            embeddings.ravel(),
            flat_indices,
            np.repeat(lr * errors @ weights.T, size, axis=0).ravel(),
        )
        weights -= lr / len(subword_ids) / size * mean_embeddings.T @ errors
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    subwords: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Tune logit scaling to minimise log loss on the holdout set, then select the rejection threshold on it."""
    mean_embeddings = np.concatenate(
        [
            model.embeddings[subwords[:, :size]].mean(axis=1)
            for size in _CALIBRATION_SIZES
        ]
    )
    sizes = np.concatenate(
        [np.minimum(sizes, size) for size in _CALIBRATION_SIZES]
    ).astype(float)
    labels = np.tile(labels, len(_CALIBRATION_SIZES))
    # Smooth the labels as in Platt scaling, so that a perfectly classified sample still gives a finite scale.
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(len(model.languages))[labels] + smoothing / len(
        model.languages
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets
            * np.log(
                candidate.probabilities(mean_embeddings, sizes) + np.finfo(float).tiny
            )
        )

    param_grid = product(np.geomspace(0.25, 32, 22), (0, 2, 4, 8, 16, 32))
    model = min(
        (
            replace(model, sharpness=scale, hesitation=damping)
            for scale, damping in param_grid
        ),
        key=log_loss,
    )
    probs = model.probabilities(mean_embeddings, sizes)
    confidence = probs.max(axis=1)
    is_correct = probs.argmax(axis=1) == labels
    for threshold in np.arange(50, 100) / 100:
        accepted = confidence >= threshold
        if np.count_nonzero(is_correct & accepted) >= precision * np.count_nonzero(
            accepted
        ):
            break
    return replace(model, threshold=float(threshold))
