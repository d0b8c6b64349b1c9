"""Co-occurrence analysis of tickers mentioned in the same comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    explode,
    posexplode,
    size,
)

from tickerpulse.functions.aggregates import count_rows
from tickerpulse.operators import graph
from tickerpulse.operators.frames import spread_by
from tickerpulse.workspace import materialize


def build_baskets(comments: DataFrame) -> DataFrame:
    """Count `comments` per `basket`, the sorted set of tickers that a comment mentions.

    Popular sets repeat often, so this table is far smaller than the mentions. It is materialized once
    and reused by every other function in this module.
    """
    comments_with_tickers = comments.filter(size("tickers") > 0)
    basket = array_sort(array_distinct("tickers")).alias("basket")
    return materialize(
        comments_with_tickers.groupBy(basket).agg(count_rows("comments"))
    )


def count_tickers(baskets: DataFrame) -> DataFrame:
    """Count the `comments` that mention each `ticker`."""
    exploded_baskets = baskets.select(explode("basket").alias("ticker"), "comments")
    return exploded_baskets.groupBy("ticker").agg(F.sum("comments").alias("comments"))


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the comments that mention each ticker pair as `together`, with `ticker_a` < `ticker_b`.

    Pairs are generated within a row, so the fan-out is bounded by one comment's length. They are
    partially aggregated before the shuffle.
    """
    remaining_tickers = F.slice("basket", col("place") + 2, size("basket"))
    return (
        spread_by(baskets.filter(size("basket") > 1), "basket")
        .select("*", posexplode("basket").alias("place", "ticker_a"))
        .select("ticker_a", explode(remaining_tickers).alias("ticker_b"), "comments")
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("comments").alias("together"))
    )


def compute_pair_metrics(baskets: DataFrame) -> DataFrame:
    """Return the `count_pairs` output with each ticker's comment count, `jaccard` similarity and `lift`."""
    ticker_counts = count_tickers(baskets)
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("together", "comments_a", "comments_b")
    )
    return (
        count_pairs(baskets)
        .join(ticker_counts.toDF("ticker_a", "comments_a"), "ticker_a")
        .join(ticker_counts.toDF("ticker_b", "comments_b"), "ticker_b")
        .select(
            "ticker_a",
            "ticker_b",
            "together",
            "comments_a",
            "comments_b",
            (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
            (
                pair_count
                * baskets.agg(F.sum("comments")).scalar()
                / (count_a * count_b)
            ).alias("lift"),
        )
    )


def compute_centrality(baskets: DataFrame) -> DataFrame:
    """Compute the PageRank of each co-mentioned ticker, weighting edges by co-mention count."""
    return graph.page_rank(count_pairs(baskets)).toDF(
        "ticker", "neighbours", "strength", "centrality"
    )


def groups(
    baskets: DataFrame, min_co_mentions: int = 2, min_jaccard: float = 0.05
) -> DataFrame:
    """Group all mentioned tickers into connected components, using pairs that meet both thresholds as edges."""
    strong_pairs = compute_pair_metrics(baskets).filter(
        (col("together") >= min_co_mentions) & (col("jaccard") >= min_jaccard)
    )
    components = graph.connected_components(
        materialize(strong_pairs.select("ticker_a", "ticker_b"))
    )
    members = (
        count_tickers(baskets)
        .join(components.toDF("ticker", "group_id"), "ticker", "left")
        .withColumn("group_id", coalesce("group_id", "ticker"))
    )
    group_stats = members.groupBy("group_id").agg(
        count_rows("group_size"), F.sum("comments").alias("group_mentions")
    )
    return members.join(group_stats, "group_id").select(
        "ticker", "group_id", "group_size", "group_mentions"
    )
