"""Connected components and PageRank as iterative joins, materialized between iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.skew import find_hot_keys, join_dimension
from claimlake.runtime.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` in ``edges (node, neighbour)`` with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). These never increase the edge count and shorten paths
    geometrically, until every component is a star centred on its minimum node.
    """
    endpoints = ("node", "neighbour")
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    edges = materialize(oriented_edges.filter("node <> neighbour").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(
        F.explode(F.array(*endpoints)).alias("node"),
        F.col("neighbour").alias("component"),
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    reversed_edges = edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("larger")
    )
    joined = join_dimension(reversed_edges, _min_neighbours(edges), "node")
    return joined.select(
        F.col("larger").alias("node"), F.coalesce("least", "node").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges), "node", "inner")
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("neighbour")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank for ``nodes (node)`` over ``edges (source, target, weight)``.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Scores start uniform and sum
    to 1. The score of a sink (a node with no outgoing edges) is redistributed across all nodes.
    """
    degrees = materialize(_compute_degrees(nodes, edges))
    node_count, sink_count = degrees.agg(
        F.count("*"), F.count_if(F.col("weight_out") == 0)
    ).first()
    if node_count == 0:
        return degrees.withColumn("score", F.lit(0.0))

    links = materialize(_compute_transition_weights(degrees, edges))
    hot_keys = find_hot_keys(links, "node")
    # Partition once and cache so the join only shuffles scores. Lost blocks are rebuilt from the materialized links.
    links = hot_keys.scatter(links).repartition(*hot_keys.join_columns).persist()
    try:
        scores = degrees.select("node", F.lit(1 / node_count).alias("score"))
        sink_mass = sink_count / node_count
        damped_contributions = damping * F.sum(F.col("score") * F.col("share"))
        is_sink = F.max("is_sink").alias("is_sink")
        for iteration in range(1, iterations + 1):
            base_score = (1 - damping + damping * sink_mass) / node_count
            scores = (
                links.join(
                    hot_keys.replicate(scores.drop("is_sink")).hint("shuffle_hash"),
                    hot_keys.join_columns,
                )
                .groupBy(F.col("target").alias("node"))
                .agg((damped_contributions + base_score).alias("score"), is_sink)
            )
            if (
                sink_count
                or iteration % _ITERATIONS_PER_CHECKPOINT == 0
                or iteration == iterations
            ):
                scores = materialize(scores)
            if sink_count:
                sink_mass = scores.filter("is_sink").agg(F.sum("score")).first()[0]
    finally:
        links.unpersist()
    return degrees.join(scores.drop("is_sink"), "node")


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    zero = F.lit(0)
    weights = (
        nodes.select("node", zero.alias("weight_in"), zero.alias("weight_out"))
        .union(edges.select("target", "weight", zero))
        .union(edges.select("source", zero, "weight"))
    )
    return weights.groupBy("node").agg(
        F.sum("weight_in").alias("weight_in"), F.sum("weight_out").alias("weight_out")
    )


def _compute_transition_weights(degrees: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the fraction of its score that each ``node`` contributes to each ``target``.

    A zero-weight self-loop on every node keeps nodes with no incoming edges in the result
    and carries the ``is_sink`` flag.
    """
    weighted_edges = join_dimension(
        edges.withColumnRenamed("source", "node"), degrees, "node", "inner"
    )
    transitions = weighted_edges.selectExpr(
        "node", "target", "weight / weight_out AS share", "false AS is_sink"
    )
    return transitions.union(degrees.selectExpr("node", "node", "0", "weight_out = 0"))
