"""Thread summaries, author profiles and copy-paste campaign detection.

The input is the latest version of each comment, with tokens, tickers and sentiment.

The data is heavily skewed: one thread can hold half of a day's comments, and one account a tenth of all
comments. Everything here therefore uses partial aggregation instead of sorting or collecting comments
per thread or author.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from tickerpulse.functions import clock
from tickerpulse.functions.aggregates import count_rows, mean_sentiment
from tickerpulse.functions.text import fingerprint
from tickerpulse.operators import graph
from tickerpulse.operators.text import explode_distinct_words
from tickerpulse.workspace import materialize


def with_thread(comments: DataFrame) -> DataFrame:
    """Add `thread`, extracted from the permalink; empty or null if the permalink has no thread id."""
    return comments.withColumn(
        "thread", regexp_extract("permalink", "/comments/([^/]*)", 1)
    )


def with_text_key(comments: DataFrame) -> DataFrame:
    """Add `text_key`, a hash of `final`, and `text_length` in tokens, for use in place of the full text."""
    return comments.withColumns(
        {"text_key": fingerprint("final"), "text_length": size("tokens")}
    )


def summarise_threads(comments: DataFrame) -> DataFrame:
    """Summarise each `thread`: size, time span, mean sentiment, most mentioned ticker and top-scoring comment."""
    thread_comments = materialize(
        comments.filter(col("thread") != "").select(
            "thread", "id", "author", "created_est", "score", "sentiment", "tickers"
        )
    )
    score_sort_key = struct(isnull("score"), -col("score").cast("bigint"), "id")
    summary = thread_comments.groupBy("thread").agg(
        count_rows("comments"),
        count_distinct("author").alias("authors"),
        F.min("created_est").alias("first_at"),
        F.max("created_est").alias("last_at"),
        mean_sentiment(),
        F.min(score_sort_key)["id"].alias("top_comment_id"),
    )
    return summary.join(
        _aggregate_ticker_mentions(thread_comments, "thread"), "thread", "left"
    ).select(*summary.columns[:-1], "top_ticker", "top_comment_id")


def author_profiles(comments: DataFrame, session_gap: int = 1800) -> DataFrame:
    """Aggregate activity, distinct texts, sentiment and ticker mentions per `author`.

    Requires the columns added by `with_text_key`.
    """
    author_comments = materialize(
        comments.filter(isnotnull("author")).select(
            "author", "created_est", "text_key", "sentiment", "tickers"
        )
    )
    text_stats = author_comments.groupBy("author").agg(
        count_rows("comments"),
        count_distinct("text_key").alias("distinct_texts"),
        mean_sentiment(),
    )
    return (
        text_stats.join(
            _compute_author_activity(author_comments, session_gap), "author"
        )
        .join(_aggregate_ticker_mentions(author_comments, "author"), "author", "left")
        .fillna(0, ["mentions", "tickers"])
        .select(
            "author",
            "comments",
            "active_days",
            "distinct_texts",
            "sessions",
            "mean_sentiment",
            "mentions",
            "tickers",
            "top_ticker",
        )
    )


def detect_campaigns(
    comments: DataFrame, min_tokens: int = 8, min_authors: int = 3
) -> DataFrame:
    """Find texts that mention a ticker and were posted by at least `min_authors` accounts on the same date."""
    return (
        _get_campaign_candidates(comments, min_tokens)
        .groupBy(
            "campaign_date",
            "final",
            array_sort(array_distinct("tickers")).alias("tickers"),
            "sentiment",
        )
        .agg(
            count_rows("comments"),
            count_distinct("author").alias("authors"),
            F.min("created_est").alias("first_at"),
            F.max("created_est").alias("last_at"),
        )
        .filter(col("authors") >= min_authors)
        .select(
            "campaign_date",
            "final",
            "comments",
            "authors",
            "first_at",
            "last_at",
            "tickers",
            "sentiment",
        )
    )


def find_author_rings(
    comments: DataFrame, min_tokens: int = 8, min_authors: int = 3
) -> DataFrame:
    """Group authors into rings: components connected by shared campaigns (see `detect_campaigns`).

    Each member is linked only to the campaign's leader, its lexicographically smallest author. This gives
    the same components as linking every pair of members, with only one edge per member.
    """
    campaign_keys = ["campaign_date", "text_key"]
    posts = materialize(
        _get_campaign_candidates(comments, min_tokens)
        .filter(isnotnull("author"))
        .select(*campaign_keys, "author")
        .distinct()
    )
    leaders = (
        posts.groupBy(*campaign_keys)
        .agg(F.min("author").alias("leader"), count_rows("authors"))
        .filter(col("authors") >= min_authors)
    )
    edges = materialize(
        posts.join(leaders.hint("rebalance"), campaign_keys)
        .groupBy("author", "leader")
        .agg(count_rows("campaigns"))
    )
    # Every campaign has one leader, so summing the campaigns led by a ring's members counts each exactly once.
    campaigns_led = F.sum(when(col("author") == col("leader"), col("campaigns")))
    components = graph.connected_components(edges.select("author", "leader")).toDF(
        "author", "ring_id"
    )
    members = materialize(
        edges.groupBy("author")
        .agg(F.sum("campaigns").alias("campaigns"), campaigns_led.alias("led"))
        .join(components, "author")
    )
    rings = members.groupBy("ring_id").agg(
        count_rows("ring_size"), F.sum("led").alias("ring_campaigns")
    )
    return members.join(rings.hint("rebalance"), "ring_id").select(
        "author", "ring_id", "ring_size", "campaigns", "ring_campaigns"
    )


def _get_campaign_candidates(comments: DataFrame, min_tokens: int) -> DataFrame:
    candidates = comments.filter(
        (col("text_length") >= min_tokens) & (size("tickers") > 0)
    )
    return candidates.withColumn("campaign_date", clock.to_date("created_est"))


def _aggregate_ticker_mentions(comments: DataFrame, group_key: str) -> DataFrame:
    counts = (
        explode_distinct_words(comments, "tickers", "ticker")
        .groupBy(group_key, "ticker")
        .count()
    )
    return counts.groupBy(group_key).agg(
        F.sum("count").alias("mentions"),
        count_rows("tickers"),
        F.min(struct(-col("count"), "ticker"))["ticker"].alias("top_ticker"),
    )


def _compute_author_activity(comments: DataFrame, session_gap: int) -> DataFrame:
    """Count `active_days` and `sessions` per author.

    Comments are pre-aggregated into buckets of `session_gap` seconds, since one bucket cannot span two sessions.
    """
    epoch_seconds = clock.to_epoch_seconds("created_est")
    buckets = comments.groupBy(
        "author",
        clock.to_date("created_est").alias("day"),
        clock.period_index("created_est", session_gap),
    ).agg(F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last"))
    idle_seconds = col("first") - lag("last").over(
        Window.partitionBy("author").orderBy("first")
    )
    return (
        buckets.withColumn(
            "opens_session", coalesce(idle_seconds > session_gap, lit(True))
        )
        .groupBy("author")
        .agg(
            count_distinct("day").alias("active_days"),
            count_if("opens_session").alias("sessions"),
        )
    )
