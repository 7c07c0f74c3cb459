import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from claimlake.llm import queries
from claimlake.llm.simhash import (
    select_anchors,
    find_hamming_components,
    find_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    id_sort_key,
    make_prose,
    read_stored_rows,
)
from tests.support import row_multiset, collect_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_hamming_groups(values, max_distance):
    pairs = combinations(range(len(values)), 2)
    return reference_connected_components(
        len(values),
        (
            (a, b)
            for a, b in pairs
            if (values[a] ^ values[b]).bit_count() <= max_distance
        ),
    )


def test_groups_match_all_pairs_reference(spark, corpus):
    rows = sorted(
        read_stored_rows(corpus, "documents", "doc_id", "text"),
        key=lambda row: id_sort_key(row[0]),
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_hamming_groups(fingerprints, 3)
    expected = [
        (rows[i][0], f"{fingerprints[i]:016x}", rows[root][0], i == root)
        for i, root in enumerate(roots)
    ]
    assert row_multiset(queries.near_duplicate_groups(spark, corpus)) == Counter(
        expected
    )


@pytest.mark.parametrize("distance", range(7))
def test_every_set_of_matching_positions_contains_an_anchor(distance):
    for size in range(1, 8 - distance):
        anchors = select_anchors(distance, size)
        for matching_positions in combinations(range(8), 8 - distance):
            assert any(set(anchor) <= set(matching_positions) for anchor in anchors)


@pytest.mark.parametrize(
    "distance, block_size, anchor_size", [(3, 256, None), (3, 8, 4), (1, 4, 3)]
)
def test_components_match_reference_for_chains_and_skewed_buckets(
    spark, as_if_large, distance, block_size, anchor_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(
            flip_random_bits(chain[-1], rng.choice([distance] * 5 + [distance + 1]))
        )
    cluster = [
        flip_random_bits(centre, rng.randint(1, distance + 2)) for _ in range(250)
    ]
    signed_hashes = sorted(
        {value - (value >> 63 << 64) for value in [*chain, *cluster, 0, 2**64 - 1]}
    )
    roots = reference_hamming_groups(
        [value % 2**64 for value in signed_hashes], distance
    )
    expected = {
        signed_hashes[i]: signed_hashes[root]
        for i, root in enumerate(roots)
        if roots.count(root) > 1
    }
    nodes_df = spark.createDataFrame([(value,) for value in signed_hashes], "node long")
    assert (
        dict(
            collect_rows(
                find_hamming_components(nodes_df, distance, block_size, anchor_size)
            )
        )
        == expected
    )


def test_large_duplicate_group_keeps_one_row_and_preserves_passthrough_columns(
    spark, as_if_large
):
    rows = [
        (doc_id, make_prose(doc_id if doc_id % 3 else 0, 30))
        for doc_id in range(3, 300)
    ]
    extra_columns = {
        "row": F.create_map("doc_id", "doc_id"),
        "node": F.lit("mine"),
        "KEPT": F.lit("replaced"),
    }
    groups_df = find_near_duplicates(
        make_documents_df(spark, rows).withColumns(extra_columns),
        carry=list(extra_columns),
    )
    assert groups_df.columns == [
        "doc_id",
        "row",
        "node",
        "fingerprint",
        "component_id",
        "kept",
    ]
    expected = [
        (doc_id, "mine", doc_id if doc_id % 3 else 3, bool(doc_id % 3) or doc_id == 3)
        for doc_id, _ in rows
    ]
    assert row_multiset(groups_df, "doc_id", "node", "component_id", "kept") == Counter(
        expected
    )
