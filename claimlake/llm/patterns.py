"""Choose sequence packing patterns using only the histogram of piece lengths.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021):
enumerate the patterns of up to three lengths that fill a sequence, fit their repeat counts by
non-negative least squares, round, and pack the remainder by best fit. Time and memory depend only
on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Each round of the fit adds patterns to the active set, then runs a fixed number of gradient steps.
_ACTIVE_SET_ROUNDS = 12
_GRADIENT_STEPS = 150


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``lengths`` given as (length, multiplicity) pairs."""

    lengths: tuple[tuple[int, int], ...]
    repeats: int


def choose_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns holding exactly ``histogram[n]`` pieces of each length ``n``. The last index is the capacity."""
    candidates = enumerate_full_patterns(histogram)
    active_set, repeats = fit_repeats(candidates, histogram)
    remaining, selected = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable"):
        lengths = Counter(
            length for length in candidates[:, active_set[index]].tolist() if length
        )
        if count := min(
            round(repeats[index]),
            *(
                remaining[length] // multiplicity
                for length, multiplicity in lengths.items()
            ),
        ):
            selected.append(PackingPattern(tuple(lengths.items()), count))
            for length, multiplicity in lengths.items():
                remaining[length] -= multiplicity * count
    return selected + pack_best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all ways to fill a sequence with up to three observed lengths, one per column. A 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((3, 0), dtype=np.int32)]
    for longest in np.flatnonzero(histogram):
        free_space = capacity - longest
        middle = np.arange((free_space + 1) // 2, min(longest, free_space) + 1)
        middle = middle[is_present[middle] & is_present[free_space - middle]]
        patterns.append(
            np.array(
                [np.full_like(middle, longest), middle, free_space - middle],
                dtype=np.int32,
            )
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram by non-negative least squares and return the active pattern indices and repeat counts.

    As in an active-set method, each round adds only the highest-scoring pattern for each length and
    drops patterns whose count fell to zero. This keeps the solution sparse and the rounding error small.
    """
    active_set = np.empty(0, dtype=np.int64)
    repeats = np.empty(0)
    for _ in range(_ACTIVE_SET_ROUNDS):
        scores = _compute_residual(patterns[:, active_set], repeats, histogram)[
            patterns
        ].sum(axis=0)
        scores[active_set] = 0
        added = _select_best_per_length(patterns, scores, len(histogram))
        active_set = np.append(active_set, added)
        repeats = _run_gradient_descent(
            patterns[:, active_set], np.append(repeats, np.zeros(len(added))), histogram
        )
        active_set = active_set[repeats > 0]
        repeats = repeats[repeats > 0]
    return active_set, repeats


def _count_pieces(
    patterns: np.ndarray, repeats: np.ndarray, num_lengths: int
) -> np.ndarray:
    piece_counts = np.bincount(
        patterns.ravel(), np.tile(repeats, len(patterns)), num_lengths
    )
    piece_counts[0] = 0
    return piece_counts


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    return histogram - _count_pieces(patterns, repeats, len(histogram)).astype(float)


def _select_best_per_length(
    patterns: np.ndarray, scores: np.ndarray, num_lengths: int
) -> np.ndarray:
    max_scores = np.full(num_lengths, 1e-6)
    best_indices = np.full(num_lengths, -1)
    for lengths in patterns:
        np.maximum.at(max_scores, lengths, scores)
    for lengths in patterns:
        top_indices = np.flatnonzero(scores == max_scores[lengths])
        np.maximum.at(best_indices, lengths[top_indices], top_indices)
    return np.unique(best_indices[best_indices >= 0])


def _run_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. A pattern's step size is the inverse of its Gram matrix row sum."""
    patterns = np.ascontiguousarray(patterns, dtype=np.intp)
    step_sizes = 1 / _count_pieces(patterns, np.ones(len(repeats)), len(histogram))[
        patterns
    ].sum(axis=0)
    lookahead = repeats
    for iteration in range(_GRADIENT_STEPS):
        updated = np.maximum(
            lookahead
            + step_sizes
            * _compute_residual(patterns, lookahead, histogram)[patterns].sum(axis=0),
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats


def pack_best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, processing sequences with the same layout as one group."""
    capacity = len(histogram) - 1
    by_free_space = [(capacity, PackingPattern((), sum(histogram) + 1))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, best_fit = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            multiplicity = min(free_space // length, remaining)
            repeats = min(best_fit.repeats, remaining // multiplicity)
            insort(
                by_free_space,
                (
                    free_space - multiplicity * length,
                    PackingPattern(
                        (*best_fit.lengths, (length, multiplicity)), repeats
                    ),
                ),
            )
            if repeats < best_fit.repeats:
                insort(
                    by_free_space,
                    (
                        free_space,
                        PackingPattern(best_fit.lengths, best_fit.repeats - repeats),
                    ),
                )
            remaining -= multiplicity * repeats
    return [pattern for _, pattern in by_free_space if pattern.lengths]
