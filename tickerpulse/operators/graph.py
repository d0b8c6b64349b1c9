"""Connected components and PageRank on undirected edge lists, implemented with joins and aggregations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from tickerpulse.functions.aggregates import count_rows
from tickerpulse.workspace import materialize, make_rolling_materializer

_CHECKPOINT_INTERVAL = 4


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, identified by its smallest node.

    This alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). The number of
    iterations grows logarithmically with path length, and the number of edges never grows.
    """
    input_edges = edge_list.toDF("a", "b")
    edges = input_edges.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    checkpoint = make_rolling_materializer()
    while True:
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        if _is_star_forest(edges):
            break
    nodes = input_edges.select(explode(array("a", "b")).alias("node")).withColumn(
        "component", col("node")
    )
    return nodes.union(edges).groupBy("node").agg(F.min("component").alias("component"))


def page_rank(
    edge_list: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank from an edge list of two node columns and a weight.

    Returns `node`, `neighbours`, `strength` and `rank`.

    On an undirected graph the iteration matrix has real eigenvalues between `-damping` and `damping`.
    Chebyshev acceleration (Golub and Varga, 1961) then reaches the tolerance in a known number of steps,
    under a third of those that plain power iteration needs.
    """
    input_edges = edge_list.toDF("a", "b", "weight")
    directed_edges = materialize(
        input_edges.selectExpr("stack(2, a, b, b, a) AS (node, target)", "weight")
    )
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            count_rows("neighbours"), F.sum("weight").alias("strength")
        )
    )
    node_count, total_strength = nodes.agg(
        count_rows("nodes"), F.sum("strength")
    ).first()
    if not node_count:
        return nodes.withColumn("rank", lit(0.0))
    # A self-loop with a null share carries each node's current and previous rank through an iteration.
    transitions = materialize(
        directed_edges.join(nodes, "node")
        .select("node", "target", (col("weight") / col("strength")).alias("share"))
        .union(nodes.select("node", "node", lit(None)))
    )
    initial_rank = (1 - damping) / node_count + damping * col(
        "strength"
    ) / total_strength
    ranks = nodes.select(
        "node", initial_rank.alias("rank"), initial_rank.alias("previous")
    )
    is_self_loop = isnull("share")
    power_step = (1 - damping) / node_count + damping * F.sum(
        col("rank") * col("share")
    )
    checkpoint = make_rolling_materializer()
    for iteration, omega in enumerate(_chebyshev_weights(damping, tolerance), 1):
        ranks = (
            transitions.join(ranks, "node")
            .groupBy(col("target").alias("node"))
            .agg(
                (
                    omega * power_step
                    + (1 - omega) * F.max(when(is_self_loop, col("previous")))
                ).alias("rank"),
                F.max(when(is_self_loop, col("rank"))).alias("previous"),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = checkpoint(ranks)
    return nodes.join(ranks.drop("previous"), "node")


def _chebyshev_weights(spectral_radius: float, tolerance: float) -> list[float]:
    convergence_factor = spectral_radius / (1 + math.sqrt(1 - spectral_radius**2))
    weights = [1.0, 1 / (1 - spectral_radius**2 / 2)]
    while 2 * convergence_factor ** len(weights) > tolerance:
        weights.append(1 / (1 - spectral_radius**2 * weights[-1] / 4))
    return weights


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined_edges = edges.join(
        min_neighbours.hint("rebalance"), col("low") == col("node"), "left"
    )
    return joined_edges.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    other_endpoint = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_edges = edges.join(min_neighbours.hint("rebalance"), "high")
    return joined_edges.select(
        other_endpoint.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        count_rows("links"), bool_or("is_high").alias("leaf")
    )
    return nodes.filter(col("leaf") & (col("links") > 1)).isEmpty()
