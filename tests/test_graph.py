"""Test connected components, PageRank and global ranking on edge cases that are rare in the forum data."""

import random

import numpy as np
from pyspark.sql.functions import col, desc

from tests.comparing import assert_rows_equal
from tests.made_up import make_df
from tickerpulse.operators import frames, graph
from tickerpulse.session import clone_session


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 900)],
        (300, 300),
        (400, 401),
        (401, 400),
    ]
    components = [chain, [999, *range(500, 900)], [300], [400, 401]]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_rows_equal(
        graph.connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_page_rank_matches_exact_solution_on_disconnected_bipartite_graph(spark):
    edges = [(node, node + 1, 1 + node % 3) for node in range(20)] + [
        (21, leaf, 1000) for leaf in range(22, 30)
    ]
    weights = np.zeros((30, 30))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected_ranks = np.linalg.solve(
        np.eye(30) - 0.85 * weights / weights.sum(axis=0), np.full(30, 0.15 / 30)
    )
    ranks_df = graph.page_rank(make_df(spark, "a int, b int, weight int", edges))
    assert_rows_equal(
        ranks_df.select("node", "rank"), list(enumerate(expected_ranks.tolist()))
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(1000).withColumn("score", col("id") % 3)
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    assert_rows_equal(
        frames.with_global_row_number(df, [desc("score"), "id"]), expected
    )
