import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake.llm.linking import (
    EDGE_SCHEMA,
    extend_components,
    find_components,
    union_find,
)
from tests.llm.corpus import reference_connected_components
from tests.support import collect_rows


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_maps_each_node_to_component_minimum(edges):
    nodes, roots = union_find(*np.array(edges, dtype=np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == {
        node: root
        for node, root in enumerate(reference_connected_components(30, edges))
        if node != root
    }


def test_merges_components_across_partitions(spark, as_if_large):
    shuffled_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes[:150], shuffled_nodes[1:150]),
        *((shuffled_nodes[150], node) for node in shuffled_nodes[151:]),
    ]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA).repartition(6)
    assert dict(collect_rows(find_components(edges_df, links_per_task=50))) == dict(
        enumerate(reference_connected_components(300, edges))
    )


def test_large_component_is_split_into_bounded_tiles_compared_only_with_outside_nodes(
    spark,
):
    members_df = spark.range(5_003).select(
        F.lit(1).alias("bucket"), F.col("id").alias("node")
    )
    components_df = spark.range(5_000).select(
        F.col("id").alias("node"), F.lit(0).cast("long").alias("component")
    )
    tile_sizes = []

    def record_tile_sizes(tiles_df):
        tile_sizes.extend(
            size for (size,) in collect_rows(tiles_df.groupBy("tile").count(), "count")
        )
        return components_df.toDF("node", "neighbour").limit(0)

    extend_components(members_df, components_df, record_tile_sizes, block_size=100)
    assert sum(tile_sizes) == 5_000 + 3 * 50 and max(tile_sizes) < 150
