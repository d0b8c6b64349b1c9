"""Ticker mention trends over time, computed from the output of `symbols.mentions`.

Mentions are always pre-aggregated by hour or day before window functions are applied. The number of rows
per ticker then depends on the date range rather than the ticker's popularity, which avoids skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    grouping,
    hour,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from tickerpulse.functions import aggregates, clock
from tickerpulse.functions.aggregates import (
    count_rows,
    mean_sentiment_from_totals,
    mean_sentiment,
)
from tickerpulse.functions.clock import HOUR
from tickerpulse.operators.frames import spread_by, top_per_group
from tickerpulse.workspace import materialize


def rank_tickers_by_mentions(
    mentions: DataFrame,
    units: tuple[str, ...] = ("hour", *clock.CALENDAR_UNITS),
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` most mentioned tickers per period, with author count, share of mentions and mean sentiment."""
    hourly_totals = mentions.groupBy(
        clock.period_start("created_est", "hour").alias("hour"), "ticker", "author"
    ).agg(*aggregates.mention_totals())
    period_keys = ["unit", "period_start"]
    ticker_stats = (
        hourly_totals.select("*", clock.explode_periods("hour", units))
        .groupBy(*period_keys, "ticker")
        .agg(
            *aggregates.merge_mention_totals(),
            count_distinct("author").alias("authors")
        )
        .withColumn(
            "share",
            col("mentions") / F.sum("mentions").over(Window.partitionBy(*period_keys)),
        )
    )
    return top_per_group(
        ticker_stats, period_keys, [desc("mentions"), "ticker"], top_n
    ).select(
        *period_keys,
        "position",
        "ticker",
        "mentions",
        "authors",
        "share",
        mean_sentiment_from_totals()
    )


def rank_tickers_by_authors(mentions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` tickers per day, ranked by number of distinct authors.

    `mean_sentiment` is the mean of the per-author means. `loudest_share` is the fraction of `mentions`
    written by the most active author. Mentions with a null author are excluded.
    """
    author_stats = (
        mentions.filter(isnotnull("author"))
        .groupBy(clock.to_date("created_est").alias("mention_date"), "ticker", "author")
        .agg(count_rows("mentions"), avg("sentiment").alias("sentiment"))
    )
    ticker_stats = author_stats.groupBy("mention_date", "ticker").agg(
        count_rows("authors"),
        F.sum("mentions").alias("mentions"),
        (F.max("mentions") / F.sum("mentions")).alias("loudest_share"),
        mean_sentiment(),
    )
    ranked = top_per_group(
        ticker_stats, ["mention_date"], [desc("authors"), "ticker"], top_n
    )
    return ranked.select("mention_date", "position", *ticker_stats.columns[1:])


def build_hourly_series(mentions: DataFrame) -> DataFrame:
    """Build a gap-filled hourly series from each ticker's first mention to its last, with rolling 24-hour metrics."""
    ticker_window = Window.partitionBy("ticker").orderBy("hour")
    fill_until = coalesce(lead("hour").over(ticker_window) - 1, col("hour"))
    has_mentions = col("silent_for") == 0
    gap_filled = (
        mentions.groupBy(
            "ticker", clock.period_index("created_est", HOUR).alias("hour")
        )
        .agg(*aggregates.mention_totals())
        .transform(spread_by, "ticker")
        .withColumn("hours", sequence("hour", fill_until))
        .select(
            "ticker",
            "mentions",
            "sentiment_sum",
            posexplode("hours").alias("silent_for", "hour"),
        )
        .withColumns(
            {
                name: when(has_mentions, col(name)).otherwise(0)
                for name in ("mentions", "sentiment_sum")
            }
        )
    )
    window_24h = ticker_window.rowsBetween(-23, 0)
    return gap_filled.select(
        "ticker",
        clock.from_epoch_seconds(col("hour") * HOUR).alias("hour_start"),
        "mentions",
        mean_sentiment_from_totals(),
        (col("mentions") - lag("mentions").over(ticker_window)).alias(
            "mentions_change"
        ),
        F.sum("mentions").over(window_24h).alias("mentions_24h"),
        try_divide(
            F.sum("sentiment_sum").over(window_24h), F.sum("mentions").over(window_24h)
        ).alias("sentiment_24h"),
    )


def detect_spikes(
    mentions: DataFrame,
    baseline_days: int = 7,
    min_mentions: int = 5,
    min_ratio: float = 4,
) -> DataFrame:
    """Find hours when a ticker's mentions reach `min_ratio` times its same-hour mean over the previous `baseline_days`."""
    hourly_stats = materialize(
        mentions.groupBy(
            "ticker", clock.period_start("created_est", "hour").alias("hour_start")
        ).agg(
            count_rows("mentions"),
            count_distinct("author").alias("authors"),
            mean_sentiment(),
        )
    )
    day = clock.period_index("hour_start", clock.DAY)
    baseline_window = (
        Window.partitionBy("ticker", hour("hour_start"))
        .orderBy(day)
        .rangeBetween(-baseline_days, -1)
    )
    return (
        hourly_stats.withColumn(
            "earlier", coalesce(F.sum("mentions").over(baseline_window), lit(0))
        )
        .filter(day >= hourly_stats.agg(F.min(day)).scalar() + baseline_days)
        .filter(
            (col("mentions") >= min_mentions)
            & (col("mentions") * baseline_days >= col("earlier") * min_ratio)
        )
        .withColumn("baseline", col("earlier") / baseline_days)
        .withColumn("ratio", try_divide("mentions", "baseline"))
        .select(
            "ticker",
            "hour_start",
            "mentions",
            "baseline",
            "ratio",
            "authors",
            "mean_sentiment",
        )
    )


def roll_up_by_sector(mentions: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up daily mentions to ticker, sector and market `level`, with mean and vote-weighted sentiment."""
    sectors = listings.select(
        "ticker", coalesce("sector", lit("unknown")).alias("sector")
    )
    enriched = mentions.join(sectors, "ticker").withColumn(
        "mention_date", clock.to_date("created_est")
    )
    group_keys = ["mention_date", "sector", "ticker"]
    weight = greatest("score", lit(1))
    level = when(grouping("sector") == 1, "market").when(
        grouping("ticker") == 1, "sector"
    )
    return (
        enriched.groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.otherwise("ticker").alias("level"),
            count_rows("mentions"),
            count_distinct("id").alias("comments"),
            mean_sentiment(),
            (F.sum(weight * col("sentiment")) / F.sum(weight)).alias(
                "weighted_sentiment"
            ),
        )
        .select(
            "level",
            *group_keys,
            "mentions",
            "comments",
            "mean_sentiment",
            "weighted_sentiment"
        )
    )
