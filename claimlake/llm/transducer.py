"""A byte-level BPE tokenizer compiled into a deterministic transducer that emits token counts.

The machine reads one character at a time. It is the composition of two smaller ones:

* The *word splitter* stands for the tokenizer's split pattern. It holds back the few characters
  whose word depends on what follows: the last of a run of spaces, or the start of a contraction.
* The *merger* stands for the merge list. A row of tokens is the BPE encoding of its bytes exactly
  if each neighbouring pair is (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023),
  so a nondeterministic machine need only know the previous token and the bytes of the current one.
  The weighted subset construction (Mohri, "Finite-State Transducers in Language and Speech
  Processing", 1997) makes it deterministic.

The whole machine is far too large to write out, and a corpus visits little of it. So a transition
is compiled the first time it is taken, and is a table lookup from then on.
"""

import json
from array import array
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from claimlake.llm.arrays import run_start_mask

# Sentinel input symbols. These are surrogate code points, which never occur in valid text.
END_OF_TEXT, SPECIAL_TOKEN = "\ud800", "\ud801"

START_STATE = 0

# The transition table is cleared between text slices once it exceeds this size, which caps it at about 150 MB.
MAX_TRANSITIONS = 1_500_000

# Suffixes that the pre-tokenizer regex splits into separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_NOTHING, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_SYMBOL_BITS = 21
_EMPTY_SLOT = -1

# The merger's hypotheses as flattened triples: the previous token and the bytes read since (both as
# vocabulary trie nodes), and the pending token count. The last hypothesis ends on a token boundary.
Guesses = list[int]
_NEW_WORD: Guesses = [0, 0, 0]


@cache
def _classify_character(character: str) -> int:
    """Classify a character by probing the tokenizer library, so that both use the same Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, example in examples.items()
            if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1
        ),
        _SPACE,
    )


@lru_cache(maxsize=1 << 16)
def _step_splitter(
    run: int, held: str, symbol: str
) -> tuple[int, str, tuple[str, ...]]:
    """Advance the word splitter by one symbol, given the current character class ``run`` and the buffer ``held``.

    Returns the new class, the new buffer, and the emitted text split into parts at word boundaries.
    """
    char_class = (
        _NOTHING
        if symbol in (END_OF_TEXT, SPECIAL_TOKEN)
        else _classify_character(symbol)
    )

    def flush_and_step(
        flushed: tuple[str, ...], run: int
    ) -> tuple[int, str, tuple[str, ...]]:
        run, held, (first, *rest) = _step_splitter(run, "", symbol)
        return run, held, (*flushed[:-1], flushed[-1] + first, *rest)

    if run == _SPACE:
        if char_class == _SPACE:
            return _SPACE, symbol, (held,)
        if char_class == _NOTHING:
            return flush_and_step((held,), _NOTHING)
        return flush_and_step(("", held), char_class if held == " " else _NOTHING)
    if held:
        if held + symbol in _CONTRACTIONS:
            return _NOTHING, "", (held + symbol, "")
        if any(suffix.startswith(held + symbol) for suffix in _CONTRACTIONS):
            return _NOTHING, held + symbol, ("",)
        return (
            flush_and_step((held,), _OTHER)
            if len(held) == 1
            else flush_and_step(tuple(held), _LETTER)
        )
    if char_class == _NOTHING:
        return _NOTHING, "", ("", "")
    if char_class == run:
        return run, "", (symbol,)
    if char_class == _SPACE:
        return _SPACE, symbol, ("", "")
    return (
        (_NOTHING, symbol, ("", ""))
        if symbol == "'"
        else (char_class, "", ("", symbol))
    )


class _BpeMerger:
    """Deterministic state machine that applies the BPE merge list to the bytes of one word."""

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = {left + right for left, right in merges} | {
            bytes([byte]) for byte in range(256)
        }
        self._spellings = sorted(
            {token[:size] for token in tokens for size in range(len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(self._spellings)}
        self._children = {
            nodes[prefix[:-1]] << 8 | prefix[-1]: node
            for prefix, node in nodes.items()
            if node
        }
        self._is_token = [prefix in tokens for prefix in self._spellings]
        self._can_grow = [
            next_prefix.startswith(prefix)
            for prefix, next_prefix in pairwise([*self._spellings, b""])
        ]
        self._can_follow = lru_cache(maxsize=1 << 17)(self._stay_apart)

    def _stay_apart(self, previous: int, token: int) -> bool:
        """Return whether BPE-encoding the concatenated bytes of two tokens reproduces those tokens."""
        expected = [self._spellings[node] for node in (previous, token) if node]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        no_merge_rank = len(self._ranks)
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, no_merge_rank) for pair in pairwise(parts)]
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected

    def read(self, hypotheses: Guesses, byte: int) -> tuple[Guesses, int]:
        """Consume one byte and return the updated hypotheses and the number of tokens completed in all of them."""
        extended, completed = [], None
        values = iter(hypotheses)
        for previous, node, pending in zip(values, values, values):
            if node := self._children.get(node << 8 | byte):
                if self._can_grow[node]:
                    extended += previous, node, pending
                if (
                    not completed
                    and self._is_token[node]
                    and self._can_follow(previous, node)
                ):
                    completed = node, 0, pending + 1
        extended += completed
        if emitted := min(extended[2::3]):
            extended[2::3] = [pending - emitted for pending in extended[2::3]]
        return extended, emitted


class CountingTransducer:
    """Token-counting transducer for a ``tokenizers`` file. ``END_OF_TEXT`` resets any state to ``START_STATE``."""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition)
        _require_byte_level_bpe(config)
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        self._merger = _BpeMerger(_decode_merges(config["model"]["merges"]))
        self._forget()

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._table = _TransitionTable()
        self._number_of(_NOTHING, "", _NEW_WORD)

    def trim(self) -> None:
        """Clear the transition cache if it is too large. This renumbers the states but does not affect counts."""
        if self._table.size > MAX_TRANSITIONS:
            self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point and return the next states and the emitted token counts."""
        keys = states << _SYMBOL_BITS | symbols
        transitions = self._table.find(keys)
        if len(miss_indices := np.flatnonzero(transitions == _EMPTY_SLOT)):
            new_keys, inverse = np.unique(keys[miss_indices], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                    for key in new_keys.tolist()
                ]
            )
            self._table.add(new_keys, compiled)
            transitions[miss_indices] = compiled[inverse]
        return transitions >> 32, transitions & 0xFFFFFFFF

    def _compile(self, state: int, code_point: int) -> int:
        run, held_count, *rest = array("i", self._states[state])
        held = "".join(map(chr, rest[:held_count]))
        hypotheses = rest[held_count:]
        symbol = chr(code_point)
        run, held, parts = _step_splitter(run, held, symbol)
        emitted = int(symbol == SPECIAL_TOKEN)
        for i, part in enumerate(parts):
            if i:
                hypotheses, emitted = _NEW_WORD, emitted + hypotheses[-1]
            for byte in part.encode():
                hypotheses, completed_count = self._merger.read(hypotheses, byte)
                emitted += completed_count
        return self._number_of(run, held, hypotheses) << 32 | emitted

    def _number_of(self, run: int, held: str, hypotheses: Guesses) -> int:
        state = array("i", [run, len(held), *map(ord, held), *hypotheses]).tobytes()
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id


class _TransitionTable:
    """Linear-probing hash table of non-negative integers with vectorized lookups."""

    def __init__(self, bits: int = 16) -> None:
        self.size, self._bits = 0, bits
        self._cells = np.full((1 << bits, 2), _EMPTY_SLOT, dtype=np.int64)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot (or the empty slot where it would be inserted) and that slot's contents."""
        slots = (
            (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> (64 - self._bits)
        ).view(np.int64)
        cells = self._cells.take(slots, axis=0)
        collisions = np.flatnonzero(
            (cells[:, 0] != keys) & (cells[:, 0] != _EMPTY_SLOT)
        )
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) % len(self._cells)
            cells[collisions] = probed = self._cells.take(next_slots, axis=0)
            collisions = collisions[
                (probed[:, 0] != keys[collisions]) & (probed[:, 0] != _EMPTY_SLOT)
            ]
        return slots, cells

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self._locate(keys)[1][:, 1]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        pending = np.column_stack([keys, values])
        self.size += len(pending)
        if self.size > 0.4 * len(self._cells):
            pending = np.concatenate(
                [pending, self._cells[self._cells[:, 0] != _EMPTY_SLOT]]
            )
            self._bits = (3 * self.size).bit_length()
            self._cells = np.full((1 << self._bits, 2), _EMPTY_SLOT, dtype=np.int64)
        while len(pending):
            slots = self._locate(np.ascontiguousarray(pending[:, 0]))[0]
            order = np.argsort(slots)
            is_first = run_start_mask(slots[order])
            self._cells[slots[order[is_first]]] = pending[order[is_first]]
            pending = pending[order[~is_first]]


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or not required_settings.items() <= {"use_regex": True, **pre_tokenizer}.items()
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only a plain byte-level BPE tokenizer without a normalizer can be compiled"
        )


def _decode_merges(merges: list) -> list[tuple[bytes, bytes]]:
    """Decode merges to raw bytes. Tokenizer files map non-printable bytes to code points from 256 upwards."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return [
        tuple(token.translate(byte_decoder).encode("latin-1") for token in pair)
        for pair in pairs
    ]
