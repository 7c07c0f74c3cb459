"""SentencePiece normalisation that tracks the source offset of each output byte."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from claimlake.llm.arrays import offsets_to_run_ids, run_offsets

SPACE_SYMBOL = "▁".encode()

_SPACE = ord(" ")

# Maps each text offset where the character map matches to (longest match length, replacement).
Rules = dict[int, tuple[int, bytes]]


@dataclass(frozen=True)
class Normalizer:
    """Text normalisation rules of a SentencePiece model.

    ``character_map`` uses the model file's precompiled format: the trie size, a double-array trie
    of the strings to replace, and the null-terminated replacements. It may be empty.
    """

    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    escape_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the offset in ``text`` of each output byte and of the end position."""
        data = np.frombuffer(text, dtype=np.uint8)
        rules = self._longest_prefixes(data)
        start = _skip_leading_spaces(text, rules) if self.remove_extra_spaces else 0
        if start == len(text):
            return b"", np.zeros(1, dtype=np.int32)
        data, source_offsets = _apply_rules(data, rules)
        if self.remove_extra_spaces:
            keep_mask = ~_find_extra_spaces(data, source_offsets)
            data = data[keep_mask]
            source_offsets = source_offsets[keep_mask]

        normalized = data.tobytes()
        source_offsets = np.append(source_offsets, np.int32(len(text)))
        if self.add_dummy_prefix:
            normalized = b" " + normalized
            source_offsets = np.append(np.int32(start), source_offsets)
        space = SPACE_SYMBOL if self.escape_spaces else b" "
        widths = np.where(
            np.frombuffer(normalized + b".", dtype=np.uint8) == _SPACE, len(space), 1
        )
        normalized = normalized.replace(b" ", space)
        source_offsets = np.repeat(source_offsets, widths)
        end = len(normalized)
        while self.remove_extra_spaces and normalized.endswith(space, 0, end):
            end -= len(space)
        return normalized[:end], source_offsets[: end + 1]

    def alters(self, text: bytes) -> bool:
        """Return whether normalisation would replace or drop any part of ``text``."""
        return (
            bool(self._longest_prefixes(np.frombuffer(text, np.uint8)))
            or self.remove_extra_spaces
            and b"  " in text
        )

    def _longest_prefixes(self, data: np.ndarray) -> Rules:
        """Find the longest match at every offset with a vectorised trie traversal."""
        if not self.character_map:
            return {}
        labels, children, replacement_offsets = self._trie
        lengths = np.zeros(len(data), dtype=np.int32)
        map_offsets = np.zeros(len(data), dtype=np.int32)
        starts, nodes, depth = (
            np.arange(len(data)),
            np.zeros(len(data), dtype=np.int64),
            0,
        )
        padded = np.append(data, np.uint8(0))
        while len(starts):
            next_bytes = padded[starts + depth]
            nodes = children[nodes] ^ next_bytes
            has_transition = (labels[nodes] == next_bytes) & (next_bytes != 0)
            starts, nodes, depth = (
                starts[has_transition],
                nodes[has_transition],
                depth + 1,
            )
            is_match = replacement_offsets[nodes] > 0
            lengths[starts[is_match]], map_offsets[starts[is_match]] = (
                depth,
                replacement_offsets[nodes[is_match]],
            )
        starts = np.flatnonzero(lengths)
        replacements = (
            self.character_map[i : self.character_map.index(0, i)]
            for i in map_offsets[starts].tolist()
        )
        return dict(zip(starts.tolist(), zip(lengths[starts].tolist(), replacements)))

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode each trie node's incoming byte label, child base index and replacement offset (0 if none)."""
        size = int.from_bytes(self.character_map[:4], "little")
        units = np.frombuffer(
            self.character_map, dtype="<u4", count=size // 4, offset=4
        ).astype(np.int64)
        # The bit fields of a unit in the darts-clone format.
        labels = units & 0x800000FF
        has_leaf = units >> 8 & 1
        offsets = units >> 10 << ((units & 0x200) >> 6)
        children = np.arange(len(units)) ^ offsets
        leaves = units.take(children, mode="clip") & 0x7FFFFFFF
        return labels, children, has_leaf * (4 + size + leaves)


def _skip_leading_spaces(text: bytes, rules: Rules) -> int:
    offset = 0
    while (rule := rules.get(offset, (1, text[offset : offset + 1])))[1] == b" ":
        offset += rule[0]
    return offset


def _apply_rules(data: np.ndarray, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Apply rules left to right, copying unmatched characters. Return the output bytes and their source offsets."""
    parts, source_offsets, cursor = [], [], 0
    character_starts = np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
    )
    for start, (length, replacement) in rules.items():
        if start >= cursor:
            parts += data[cursor:start], np.frombuffer(replacement, dtype=np.uint8)
            source_offsets += character_starts[cursor:start], np.full(
                len(replacement), start, dtype=np.int32
            )
            cursor = start + length
    return np.concatenate([*parts, data[cursor:]]), np.concatenate(
        [*source_offsets, character_starts[cursor:]]
    )


def _find_extra_spaces(data: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of leading spaces and spaces whose source offset differs from the first in their run."""
    is_space = data == _SPACE
    runs = run_offsets(is_space)
    run_starts = runs[offsets_to_run_ids(runs)]
    return is_space & (
        (run_starts == 0) | (source_offsets != source_offsets[run_starts])
    )
