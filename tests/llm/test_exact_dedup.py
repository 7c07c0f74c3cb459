import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from claimlake.llm import queries
from claimlake.llm.exact_dedup import CHUNK_WIDTHS, find_exact_duplicates
from tests.llm.corpus import make_documents_df, id_sort_key
from tests.support import row_multiset


def reference_duplicate_groups(rows):
    ranked = sorted(rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0])))
    normalized = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in ranked]
    return Counter(
        (
            ranked[i][0],
            ranked[normalized.index(text)][0],
            normalized.count(text),
            normalized.index(text) == i,
        )
        for i, text in enumerate(normalized)
    )


def test_duplicate_groups_match_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert row_multiset(queries.exact_duplicate_groups(spark, corpus)) == Counter(
        expected
    )


def test_keeps_longest_original_text_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, "ab c"),
        (3, "a b c"),
        (2, "a\tb\nc"),
        (None, "a  bc"),
        (4, "a\xa0bc"),
        (5, None),
        (6, " "),
    ]
    assert row_multiset(
        find_exact_duplicates(make_documents_df(spark, rows))
    ) == Counter(
        [(1, 2, 4, False), (3, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False)]
        + [(4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True)]
    )


@pytest.mark.parametrize("widths", [(1, 1, 2), ()], ids=["narrow", "one_digit"])
def test_distinguishes_prefixes_and_characters_split_across_chunks(
    spark, as_if_large, widths
):
    rng = random.Random(0)
    rows = [
        (rng.choice([i, i, 7, None]), "".join(rng.choices("aaéè ", k=i % 8)))
        for i in range(400)
    ]
    assert row_multiset(
        find_exact_duplicates(make_documents_df(spark, rows), digit_widths=widths)
    ) == reference_duplicate_groups(rows)


def test_compares_long_texts_in_full(spark):
    prefix = "x" * sum(CHUNK_WIDTHS)
    rows = list(
        enumerate(
            [
                prefix,
                prefix,
                prefix + "a",
                prefix * 9 + "a",
                prefix * 9 + "b",
                prefix * 9 + " b",
                prefix[1:],
            ]
        )
    )
    assert row_multiset(
        find_exact_duplicates(make_documents_df(spark, rows))
    ) == reference_duplicate_groups(rows)


def test_passes_through_extra_columns_with_arbitrary_names(spark):
    extra_columns = {
        name: F.lit(name) for name in ("row", "size", "digit", "a.b", "Kept")
    }
    groups_df = find_exact_duplicates(
        make_documents_df(spark, [(1, "a")]).withColumns(extra_columns),
        carry=list(extra_columns),
    )
    assert row_multiset(groups_df) == Counter(
        [(1, "row", "size", "digit", "a.b", 1, 1, True)]
    )
