"""MinHash LSH bands and exact Jaccard similarity for sets of character shingles."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from claimlake.llm.arrays import (
    to_code_points,
    mix64,
    offsets_to_run_ids,
    run_start_mask,
    hash_windows,
)

_EMPTY_BIN = np.iinfo(np.uint32).max

# Maximum number of line-by-shingle matrix cells held in memory at once.
_MATRIX_CELLS = 1 << 22

_BITMAP_BITS = 11
_PAIRS_PER_BATCH = 2_048


@dataclass(frozen=True)
class LineSimilarity:
    """Line matcher: two lines are similar if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A line shorter than a shingle counts as one shingle. The default bands give a candidate recall
    of 99.8% for pairs exactly at the threshold, and 99.99% at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 20
    band_rows: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity share a band."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Compute a 64-bit key for each line and band."""
        signatures = self.signatures(lines).reshape(
            len(lines), self.band_rows, self.bands
        )
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys ^ signatures[:, row])
        return keys.view(np.int64)

    def signatures(self, lines: Sequence[str]) -> np.ndarray:
        """Compute one-permutation MinHash signatures: hash shingles into bins and keep each bin's minimum hash.

        An empty bin is densified from the first non-empty bin in its own fixed random probe order
        (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
        """
        bins = self.bands * self.band_rows
        codes, offsets, tail_positions = self._characters(lines)
        hashes = hash_windows(codes, self.shingle_chars) >> 1
        bin_indices = np.repeat(
            np.arange(len(lines), dtype=np.uint32) * bins, np.diff(offsets)
        )
        bin_indices += (hashes & 0xFFFF) * bins >> 16
        hashes[tail_positions] = _EMPTY_BIN
        min_hashes = np.full(len(lines) * bins, _EMPTY_BIN, dtype=np.uint32)
        np.minimum.at(min_hashes, bin_indices, hashes)

        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
        empty_bins = empty_indices % bins
        for probe_offsets in _densification_offsets(bins):
            if not len(empty_indices):
                break
            densified[empty_indices] = probed_hashes = min_hashes.take(
                empty_indices + probe_offsets.take(empty_bins)
            )
            unfilled = np.flatnonzero(probed_hashes == _EMPTY_BIN)
            empty_indices = empty_indices.take(unfilled)
            empty_bins = empty_bins.take(unfilled)
        return densified.reshape(len(lines), bins)

    def alike_pairs(
        self, left_lines: Sequence[str], right_lines: Sequence[str]
    ) -> np.ndarray:
        """Return whether each line in ``left_lines`` is similar to the line at the same index in ``right_lines``."""
        pairs = np.array([left_lines, right_lines], dtype=object).T
        is_similar = self.may_be_alike(
            pairs.ravel(), np.arange(pairs.size).reshape(-1, 2)
        )
        if is_similar.any():
            shingles, offsets, shingle_bits = self._shingles(pairs[is_similar].ravel())
            line_ids = np.arange(len(offsets) - 1)
            keys = np.sort(
                shingles << 1
                | np.repeat(
                    line_ids >> 1 << shingle_bits + 1 | line_ids & 1, np.diff(offsets)
                )
            )
            # Keys sort by (pair, shingle, side), so a shared shingle gives adjacent keys differing only in the last bit.
            key_diffs = np.append(2, keys[1:] ^ keys[:-1])
            unions, intersections = (
                np.add.reduceat(mask, offsets[:-1:2], dtype=np.int32)
                for mask in (key_diffs > 1, key_diffs == 1)
            )
            is_similar[is_similar] = intersections / unions >= self.threshold
        return is_similar

    def alike_matrix(self, lines: Sequence[str]) -> np.ndarray:
        """Return an upper triangular boolean matrix of whether each line is similar to each later line."""
        shingles, offsets, _ = self._shingles(lines)
        line_id_bits = len(lines).bit_length()
        keys = np.sort(shingles << line_id_bits | offsets_to_run_ids(offsets))
        keys = keys[run_start_mask(keys)]
        line_ids = keys & (1 << line_id_bits) - 1
        is_run_start = run_start_mask(keys >> line_id_bits)
        set_sizes = np.bincount(line_ids, minlength=len(lines))

        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        line_ids = line_ids[is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        intersections = np.zeros((len(lines), len(lines)))
        chunk_width = _MATRIX_CELLS // len(lines) + 1
        for start in range(0, columns.max(initial=-1) + 1, chunk_width):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
            incidence = np.zeros(
                (len(lines), columns[chunk][-1] - start + 1), dtype=np.float32
            )
            incidence[line_ids[chunk], columns[chunk] - start] = 1
            intersections += incidence @ incidence.T
        return np.triu(
            intersections / (set_sizes[:, None] + set_sizes - intersections)
            >= self.threshold,
            1,
        )

    def may_be_alike(self, lines: Sequence[str], pairs: np.ndarray) -> np.ndarray:
        """Prefilter ``pairs`` (rows of two line indices) using bitmaps of hashed shingles, which avoids a sort.

        Two sets differ in at least as many shingles as their bitmaps do in bits, so there are no false negatives.
        """
        codes, offsets, tail_positions = self._characters(lines)
        bit_indices = np.repeat(np.arange(len(lines)) << _BITMAP_BITS, np.diff(offsets))
        bit_indices += hash_windows(codes, self.shingle_chars) >> (32 - _BITMAP_BITS)
        bit_indices[tail_positions] = bit_indices[offsets[:-1, None]]
        bits = np.zeros(len(lines) << _BITMAP_BITS, dtype=bool)
        bits[bit_indices] = True
        bitmaps = np.packbits(bits).view(np.uint64).reshape(len(lines), -1)
        hamming_distances = np.empty(len(pairs))
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            left, right = bitmaps.take(
                pairs[start : start + _PAIRS_PER_BATCH].T, axis=0
            )
            hamming_distances[start : start + _PAIRS_PER_BATCH] = np.bitwise_count(
                left ^ right
            ).sum(axis=1)
        max_shingles = np.diff(offsets) - self.shingle_chars + 1
        return (
            hamming_distances * (1 + self.threshold)
            <= (1 - self.threshold) * max_shingles[pairs].sum(axis=1) + 1e-9
        )

    def _characters(
        self, lines: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points, line offsets, and positions too close to a line's end to start a shingle."""
        codes, offsets = to_code_points(
            [line.ljust(self.shingle_chars, "\n") for line in lines]
        )
        return codes, offsets, offsets[1:, None] - np.arange(1, self.shingle_chars)

    def _shingles(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
        """Return collision-free shingle ids, line offsets, and the bit width of the ids.

        Enough bits are reserved to append a line index. Positions near a line's end repeat its first shingle.
        """
        codes, offsets, tail_positions = self._characters(lines)
        shingles = codes.astype(np.int64)
        char_bits = int(codes.max()).bit_length()
        shingle_bits = char_bits
        for shift in range(1, self.shingle_chars):
            if shingle_bits + char_bits + len(lines).bit_length() > 63:
                distinct, shingles = np.unique(shingles, return_inverse=True)
                shingle_bits = len(distinct).bit_length()
            shingles <<= char_bits
            shingles[:-shift] |= codes[shift:]
            shingle_bits += char_bits
        shingles[tail_positions] = shingles[offsets[:-1, None]]
        return shingles, offsets, shingle_bits


@cache
def _densification_offsets(bins: int) -> np.ndarray:
    """Return the densification probe table. Row ``n`` holds the offset from each bin to the ``n``-th bin it probes."""
    random_keys = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return np.argsort(random_keys, axis=0) - np.arange(bins)
