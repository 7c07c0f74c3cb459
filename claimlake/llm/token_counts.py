"""Exact token counting without materializing the tokens.

Texts are split into fixed-length chunks at arbitrary boundaries, and all chunks run through the
compiled tokenizer in parallel. Each chunk yields a map from its start state to its end state and
token count. These maps compose associatively, so a parallel prefix scan gives the count from each
chunk to the end (Hillis and Steele, "Data Parallel Algorithms", 1986). A single very long word
takes barely more steps than many short texts.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimlake.llm.arrays import to_code_points
from claimlake.llm.tasks import text_of, with_computed_columns
from claimlake.llm.transducer import (
    END_OF_TEXT,
    SPECIAL_TOKEN,
    START_STATE,
    CountingTransducer,
)
from claimlake.llm.vocabularies import make_executor_loader

# The state resets at each word, so this many trailing characters almost always determine a chunk's end state.
_LOOKBACK = 24

# Multiplier for packing a chunk index and a state into one integer.
_STATES = 1 << 32

# Batch enough chunks that each transducer step is one large vectorized operation.
_SLICE_BYTES = 4 << 20


def with_token_counts(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    chunk_chars: int = 192,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the length of the text's encoding by a byte-level BPE tokenizer.

    No tokens are added, and a special token's string inside a text counts as one token. The
    counts do not depend on ``chunk_chars``.

    Every row stays, whatever its id and even if repeated. A null or empty text has 0 of both, and
    a long one is counted whole. Columns with the results' names are replaced. No rows give no rows.
    """
    get_machine = make_executor_loader(
        documents.sparkSession, tokenizer_path, CountingTransducer
    )

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts).to_numpy(), count_tokens(
            get_machine(), texts.to_pylist(), chunk_chars
        )

    schema = "n_bytes long, n_tokens long"
    return with_computed_columns(
        documents, count_batch, schema, text_of(text_column), slice_bytes=_SLICE_BYTES
    )


def count_tokens(
    machine: CountingTransducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    machine.trim()
    if machine.special_strings:
        special_pattern = re.compile(
            "|".join(
                map(re.escape, sorted(machine.special_strings, key=len, reverse=True))
            )
        )
        texts = [special_pattern.sub(SPECIAL_TOKEN, text) for text in texts]
    code_points, offsets = to_code_points(
        [text + END_OF_TEXT * (chunk_chars - len(text) % chunk_chars) for text in texts]
    )
    suffix_counts = _prefix_scan(
        *_build_state_maps(machine, code_points.reshape(-1, chunk_chars))
    )
    return -np.diff(suffix_counts[offsets // chunk_chars])


def _run(
    machine: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(chunks), dtype=np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = machine.step(states, symbols)
        counts += emitted
    return states, counts


def _build_state_maps(
    machine: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the state maps of all chunks as one flat list of (chunk, possible start state) entries.

    Returns ``(successors, counts)``: entry ``i`` emits ``counts[i]`` tokens and continues at entry
    ``successors[i]`` of the next chunk. The list starts with one predicted state per chunk, which is exact
    at the start of a text, and a terminal entry. Entries are added until every successor is present.
    """
    predictions = np.full(len(chunks) + 1, START_STATE, dtype=np.int64)
    predictions[1:], _ = _run(machine, predictions[1:], chunks[:, -_LOOKBACK:])
    entries = np.arange(len(predictions)) * _STATES + predictions
    states, counts = _run(machine, predictions[:-1], chunks)
    exits = np.append(np.arange(1, len(predictions)) * _STATES + states, entries[-1])
    counts = np.append(counts, 0)
    while len(missing_entries := np.setdiff1d(exits, entries)):
        new_entries = np.setdiff1d(
            np.append(
                missing_entries, _propagate_missed_states(missing_entries, predictions)
            ),
            entries,
        )
        chunk_indices, states = np.divmod(
            new_entries[new_entries < len(chunks) * _STATES], _STATES
        )
        entries = np.append(entries, chunk_indices * _STATES + states)
        states, emitted = _run(machine, states, chunks[chunk_indices])
        exits = np.append(exits, (chunk_indices + 1) * _STATES + states)
        counts = np.append(counts, emitted)
    order = np.argsort(entries)
    return order[np.searchsorted(entries, exits, sorter=order)], counts


def _propagate_missed_states(
    missing_entries: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    """Propagate a missed state to every chunk with the same predicted state.

    Otherwise, in input such as a long run of dashes, each chunk would miss it in a separate iteration.
    """
    mispredicted, first_indices = np.unique(
        predictions[missing_entries // _STATES], return_index=True
    )
    chunk_indices = np.flatnonzero(np.isin(predictions, mispredicted))
    return (
        chunk_indices * _STATES
        + missing_entries[first_indices][
            np.searchsorted(mispredicted, predictions[chunk_indices])
        ]
        % _STATES
    )


def _prefix_scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compose the state maps by pointer jumping and return the token count from each entry to the end."""
    for _ in range(len(counts).bit_length()):
        successors, counts = successors[successors], counts + counts[successors]
    return counts
