"""Small test corpora. All text is synthetic, and some is deliberately malformed."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti na no mo ri su shi".split(),
    "lo": "lo ble vre oux ême ail eau que ieu dé".split(),
    "zw": "zw sch ung pf ör tz eich ach ge ver".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "\n\n",
    "a",
    "two words",
    "  Leading and trailing  ",
    "It's they're we'll I'd 'tis 'r 'l ''s 12,345.67",
    "nul \0 and \x1c separators \x85\xa0 \u3000 end",
    "é J\u030c İSTANBUL ΟΔΟΣ ﬁne ǆ ①",
    "😀👩\u200d👩\u200d👧 漢字かな交じり文 مرحبا",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext",
    "<s> </s> <unk> <0x41> ▁ ▁▁ \ufffd",
    "x" * 5_000,
    " " * 700 + "y",
]


def make_prose(seed: int, word_count: int, language: str = "ka") -> str:
    """Generate a single line of sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    ]
    return " ".join(sentences)


def make_near_duplicate(text: str, seed: int, replacement_count: int = 1) -> str:
    """Return a near-duplicate of ``text`` with ``replacement_count`` random words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), replacement_count):
        words[i] = "".join(rng.choices("bcdfgh", k=4))
    return " ".join(words)


# Nulls, blanks, unusual characters, a very long text, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, make_prose(100, 30_000)),
    *[(101, make_prose(101, 40))] * 2,
    (102, make_prose(102, 40)),
    (102, make_prose(103, 40)),
    (None, make_prose(104, 40)),
    (None, make_prose(101, 40)),
    (None, None),
]


def _table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(_table("documents", rows)).coalesce(2)


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables, filling omitted trailing columns with nulls. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(_table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_stored_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def reference_connected_components(
    node_count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node, numbered from 0, with the lowest node ID in its connected component."""
    labels = list(range(node_count))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0
