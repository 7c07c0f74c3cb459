"""Vectorized text and hashing helpers on NumPy arrays. These run inside tasks, on one batch of rows at a time."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Texts as dictionary-encoded words. Text ``i`` is ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_start = np.ones(len(sorted_columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in sorted_columns]
    )
    return is_start


def run_offsets(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal rows in sorted columns."""
    return np.append(
        np.flatnonzero(run_start_mask(*sorted_columns)), len(sorted_columns[0])
    )


def pairs_within_runs(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of all pairs within each run, with left < right. Runs must be short."""
    pair_offsets = lengths_to_offsets(
        offsets[1:][offsets_to_run_ids(offsets)] - np.arange(offsets[-1]) - 1
    )
    left_indices = offsets_to_run_ids(pair_offsets)
    return (
        left_indices,
        left_indices + 1 + np.arange(len(left_indices)) - pair_offsets[left_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    code_points = np.frombuffer(
        "".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4"
    )
    return code_points, lengths_to_offsets([len(text) for text in texts])


@cache
def categories() -> np.ndarray:
    """Return a lookup table of two-letter Unicode categories, indexed by code point."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), dtype="S2"
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return collect_nonempty_words(pc.ascii_split_whitespace(texts))


def collect_nonempty_words(word_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode the words of already split texts, dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), dtype=np.uint64, count=len(texts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def mix32(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 32-bit values with the bijective MurmurHash3 finalizer."""
    values = values ^ (values >> 16)
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 13
    values *= np.uint32(0xC2B2AE35)
    values ^= values >> 16
    return values


def hash_windows(code_points: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of each sliding window of ``width`` code points, including partial windows at the end."""
    hashes = np.full(len(code_points), width, dtype=np.uint32)
    for shift in range(min(width, len(code_points))):
        hashes *= np.uint32(0x9E3779B1)
        hashes[: len(code_points) - shift] += code_points[shift:]
    return mix32(hashes)
