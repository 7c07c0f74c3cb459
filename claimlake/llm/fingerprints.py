"""Document fingerprints using consistent weighted sampling (weighted MinHash).

Each text is a bag of lower-cased words weighted by term frequency. Every sample in a fingerprint
selects one word and one point within its weight, using random numbers that depend only on the
word (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). Two texts
match on a sample with probability equal to their generalised Jaccard similarity: the sum of the
per-word minimum weights divided by the sum of the maximum weights.

The random numbers are precomputed in pools, and a word's hash selects a window in each pool
(Raff et al., "Engineering a Simplified 0-Bit Consistent Weighted Sampling", 2018).
"""

from collections.abc import Mapping
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    to_list_array,
    mix32,
    mix64,
    offsets_to_run_ids,
    run_offsets,
    split_words,
    hash_texts,
)
from claimlake.llm.tasks import SLICE_BYTES, text_of, with_computed_columns

# Number of term hash bits used to index each of the four pools.
_POOL_BITS = 16

# Sized so that a batch's random numbers fit in the CPU cache.
_TERMS_PER_BATCH = 512


def with_fingerprints(
    documents: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    samples: int = 128,
) -> DataFrame:
    """Add a fingerprint, an array of ``samples`` integers, for each text column.

    ``columns`` maps text columns to output column names; by default ``text`` maps to
    ``fingerprint``. An estimate from 128 samples has a standard error of at most 0.045.

    A fingerprint depends only on the full text, so identical texts have identical fingerprints.
    Null, empty and blank texts get all zeros. All rows are preserved, output columns overwrite
    existing columns of the same name, and empty input produces empty output.
    """
    columns = columns or {"text": "fingerprint"}

    def compute_fingerprints(*texts: pa.Array) -> list[pa.Array]:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        signatures = compute_text_signatures(encoded.dictionary, samples)[
            encoded.indices.to_numpy()
        ]
        offsets = np.arange(len(texts[0]) + 1) * samples
        return [
            to_list_array(part.ravel(), offsets)
            for part in np.split(signatures, len(texts))
        ]

    schema = ", ".join(f"`{name}` array<int>" for name in columns.values())
    slice_bytes = SLICE_BYTES * len(columns)
    return with_computed_columns(
        documents,
        compute_fingerprints,
        schema,
        *map(text_of, columns),
        slice_bytes=slice_bytes,
    )


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    matches = F.array_remove(
        F.zip_with(fingerprint, other, lambda left, right: left == right), False
    )
    return F.size(matches) / F.size(fingerprint)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as eight lower-case hex digits per sample."""
    digits = F.transform(
        fingerprint,
        lambda sample: F.substring(F.hex(sample.cast("long") + (1 << 33)), 2, 8),
    )
    return F.lower(F.array_join(digits, ""))


def compute_text_signatures(texts: pa.Array, samples: int) -> np.ndarray:
    """Return a weighted MinHash signature matrix with one row per text."""
    words = split_words(pc.utf8_lower(texts))
    doc_terms, counts = np.unique(
        offsets_to_run_ids(words.offsets) << 32 | words.indices, return_counts=True
    )
    weighted_terms, term_indices = np.unique(
        (doc_terms & 0xFFFFFFFF) << 32 | counts, return_inverse=True
    )
    terms = hash_texts(words.distinct)[weighted_terms >> 32]
    weights = weighted_terms & 0xFFFFFFFF
    starts = run_offsets(doc_terms >> 32)[:-1]
    signatures = np.zeros((len(texts), samples), dtype=np.int32)
    if len(starts):
        signatures[doc_terms[starts] >> 32] = compute_weighted_minhash(
            terms, weights, term_indices, starts, samples
        )
    return signatures


def compute_weighted_minhash(
    terms: np.ndarray,
    weights: np.ndarray,
    term_indices: np.ndarray,
    starts: np.ndarray,
    samples: int,
) -> np.ndarray:
    """Compute weighted MinHash signatures for bags of hashed ``terms`` with positive ``weights``.

    ``starts`` gives each bag's offset in ``term_indices``. A sample is the (term, weight level) pair
    with the lowest rank. The rank depends only on that pair, so it also serves as its identifier.
    """
    hashes = mix64(terms)[term_indices]
    log_weights = np.log(weights).astype(np.float32)[term_indices]
    pool_indices = np.array(
        [hashes >> _POOL_BITS * pool & (1 << _POOL_BITS) - 1 for pool in range(4)],
        dtype=np.intp,
    )
    min_ranks = np.full((len(starts), samples), np.inf, dtype=np.float32)
    for bag_min, (start, stop) in zip(
        min_ranks, pairwise([*starts.tolist(), len(term_indices)])
    ):
        for batch_start in range(start, stop, _TERMS_PER_BATCH):
            batch = slice(batch_start, min(batch_start + _TERMS_PER_BATCH, stop))
            np.minimum(
                bag_min,
                _ranks(pool_indices[:, batch], log_weights[batch], samples).min(axis=0),
                out=bag_min,
            )
    return mix32(min_ranks.view(np.uint32)).view(np.int32)


def _ranks(
    pool_indices: np.ndarray, log_weights: np.ndarray, samples: int
) -> np.ndarray:
    """Compute each term's rank per sample: a gamma variate divided by the upper bound of its weight's step.

    In log space, step lengths follow Gamma(2, 1): the sum of two exponential variates giving the
    extent of one step below and above weight 1. Terms with weight 1 therefore need no logarithm.
    """
    scales, even, odd, exponentials = _build_random_pools(samples)
    # The smallest value determines the sample in a long text, so XOR two pools for much finer resolution than one.
    uniform = (even[pool_indices[1]] ^ odd[pool_indices[2]]).astype(np.float32)
    ranks = scales[pool_indices[0]] * uniform
    non_unit_terms = np.flatnonzero(log_weights)
    step_offset = exponentials[pool_indices[3, non_unit_terms]]
    step = step_offset - np.log(uniform[non_unit_terms] * np.float32(2**-31))
    ranks[non_unit_terms] *= np.exp(
        -step * np.floor((log_weights[non_unit_terms, None] + step_offset) / step)
    )
    return ranks


@cache
def _build_random_pools(samples: int) -> tuple[np.ndarray, ...]:
    """Return sliding windows of ``samples`` values over four pools: Gamma(2, 1), even and odd 31-bit, exponential."""
    bits = mix64(
        np.arange(1, 5 * ((1 << _POOL_BITS) + samples - 1) + 1, dtype=np.uint64)
    ).reshape(5, -1)
    exponentials = -np.log(((bits[:3] >> 12) + 0.5) * 2.0**-52).astype(np.float32)
    integers = (bits[3:] >> 33).astype(np.int32)
    pools = (
        exponentials[0] + exponentials[1],
        integers[0] & ~1,
        integers[1] | 1,
        exponentials[2],
    )
    return tuple(sliding_window_view(pool, samples) for pool in pools)
