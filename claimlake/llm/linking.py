"""Distributed union-find and pairwise comparison within arbitrarily large buckets, with bounded task size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.tasks import Batches, coalesce_batches, map_batches
from claimlake.operators.graph import connected_components
from claimlake.runtime.scratch import materialize

EDGE_SCHEMA = "node long, neighbour long"

# Number of edges a task processes per union-find pass, using about 100 MB.
EDGES_PER_TASK = 1_000_000

_ROWS_PER_BATCH = 1_024

Edges = tuple[np.ndarray, np.ndarray]


def union_find(nodes: np.ndarray, neighbours: np.ndarray) -> Edges:
    """Run vectorised union-find, returning one edge from each non-root node to its component's smallest node."""
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, neighbours]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = node_ids != node_ids[parents]
    return node_ids[is_non_root], node_ids[parents[is_non_root]]


def find_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the ``(node, neighbour)`` edges with the smallest node in its ``component``.

    Each task runs union-find over a bounded subset of the edges. The resulting forests are merged
    by iterative joins, which are needed only when a component spans tasks.
    """
    materialized = materialize(edges)
    num_edges = materialized.count()

    def build_forests(batches: Batches) -> Iterator[Edges]:
        for endpoints in coalesce_batches(
            ([column.to_numpy() for column in batch.columns] for batch in batches),
            links_per_task,
        ):
            nodes, roots = union_find(*endpoints)
            yield from ((nodes, roots), (np.unique(roots),) * 2)

    trees = map_batches(
        materialized.coalesce(num_edges // links_per_task + 1),
        build_forests,
        EDGE_SCHEMA,
    )
    return materialize(
        trees.toDF("node", "component")
        if num_edges < links_per_task
        else connected_components(trees)
    )


def find_edges_in_tiles(
    members: DataFrame, compare: Callable[[pa.RecordBatch], Edges]
) -> DataFrame:
    """Repartition by ``tile`` and return a spanning forest of the edges found by ``compare``.

    ``compare`` receives several complete tiles per batch, sorted by tile id.
    """
    tiles = members.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        tiles,
        lambda batches: (
            union_find(*compare(rows)) for rows in _rebatch_by_tile(batches)
        ),
        EDGE_SCHEMA,
    )


def extend_components(
    members: DataFrame,
    components: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    block_size: int,
) -> DataFrame:
    """Extend ``components`` with all additional edges between ``node`` values in the same ``bucket``.

    Connected members need no comparison, so a large near-duplicate cluster only incurs work for
    the nodes outside it. Each bucket's largest component and its remaining nodes (outliers) are
    split into blocks of about ``block_size``. Each outlier block is paired with every other block
    in a ``tile``, and ``find_edges`` converts the tile rows, which include ``component``, to edges.
    """
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled = materialize(labelled)
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"),
        F.ceil(F.max("count") / block_size).alias("large_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("loose_blocks"),
    )
    unresolved = materialize(buckets.filter("loose_blocks > 0"))
    if unresolved.isEmpty():
        return components

    is_outlier = F.col("component") != F.col("largest")
    outlier_blocks = F.col("loose_blocks")
    main_blocks = F.col("large_blocks")
    block_id = F.when(is_outlier, F.pmod(F.xxhash64("node"), outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(F.xxhash64("node"), main_blocks)
    )
    other_block_ids = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks)
            - 1,
        ),
        block_id,
    )
    # Both sides are materialised, so adaptive query execution can split a skewed bucket in this join.
    block_pairs = labelled.join(unresolved, "bucket").withColumn(
        "other", F.explode(other_block_ids)
    )
    tile = F.xxhash64(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return find_components(
        find_edges(block_pairs.select(tile.alias("tile"), *labelled.columns)).union(
            components
        )
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Batches:
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            rows = pa.concat_batches([*pending, batch.slice(start, _ROWS_PER_BATCH)])
            tiles = rows["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            pending = [rows.slice(last_tile_start)]
            if last_tile_start:
                yield rows.slice(0, last_tile_start)
    yield from pending
