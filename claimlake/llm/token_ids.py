"""Binary packing of token ids, and an encoder that caches the ids of each word."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlake.llm.arrays import TokenizedTexts, to_list_array, lengths_to_offsets
from claimlake.llm.tasks import iter_slices

ID_BYTES = 4

# Per-worker size limit for the word cache. Frequent words appear early, so entries are never evicted.
_MAX_CACHE_BYTES = 48 << 20


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ids into one binary value of little-endian uint32s, the format used by training shards."""
    buffers = [
        None,
        pa.py_buffer((offsets * ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class PackedEncoder:
    """Encodes texts as packed ids using a tokenizer's batch encode function."""

    def __init__(self, encode: Callable[[list], Sequence[Sequence[int]]]) -> None:
        self._encode = encode
        self._words: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text in full, without using the word cache."""
        packed = [pa.array([], pa.binary())]
        for row_slice in iter_slices([texts]):
            ids = self._encode(texts[row_slice].to_numpy(zero_copy_only=False).tolist())
            packed.append(
                pack_ids(
                    np.fromiter(chain.from_iterable(ids), np.uint32),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(packed)

    def by_word(self, words: TokenizedTexts) -> pa.Array:
        """Encode texts word by word, reusing cached ids. Tokens must not cross word boundaries."""
        match_indices = pc.index_in(
            pa.chunked_array(self._words, words.distinct.type), value_set=words.distinct
        )
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words.distinct)), hit_indices)
        new_words = words.distinct.take(miss_indices)
        new_ids = self.whole(new_words)
        ids = pa.concat_arrays(
            [
                *pa.chunked_array(self._ids, pa.binary())
                .filter(match_indices.is_valid())
                .chunks,
                new_ids,
            ]
        )
        if (
            len(miss_indices)
            and sum(
                chunk.nbytes for chunk in (*self._words, *self._ids, new_words, new_ids)
            )
            <= _MAX_CACHE_BYTES
        ):
            self._words.append(new_words)
            self._ids.append(new_ids)

        word_to_row = np.empty(len(ids), dtype=np.int32)
        word_to_row[np.concatenate([hit_indices, miss_indices])] = np.arange(len(ids))
        return pc.binary_join(
            to_list_array(ids.take(word_to_row[words.indices]), words.offsets), b""
        )
