"""Market analytics that join ticker mentions (see `symbols`) with price bars (see `quotes`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sequence,
    struct,
    when,
)

from tickerpulse.functions import aggregates, clock
from tickerpulse.functions.aggregates import count_rows, mean_sentiment
from tickerpulse.functions.clock import DAY, HOUR, MINUTE
from tickerpulse.functions.polarity import classify_sentiment
from tickerpulse.operators import matching, prices
from tickerpulse.operators.frames import with_global_row_number
from tickerpulse.workspace import materialize


def with_last_known_price(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each mention to its ticker's last known price, however stale, and add that price's age."""
    mention_keys = materialize(mentions.select("id", "ticker", "created_est"))
    priced_mentions = matching.join_last_known_quote(
        mention_keys, _materialize_prices(bars)
    )
    return priced_mentions.withColumn(
        "age_seconds", clock.seconds_between("quote_time", "created_est")
    )


def compute_match_coverage(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Count mentions matched to a current quote, and unmatched mentions by reason, per date and ticker."""
    bars = _materialize_prices(bars)
    is_matched = isnotnull("datetime")
    is_market_open = clock.is_trading_time("created_est")
    daily_counts = (
        matching.join_current_quote(
            mentions.select("ticker", "created_est"), bars, how="left"
        )
        .groupBy(clock.to_date("created_est").alias("mention_date"), "ticker")
        .agg(
            count_rows("mentions"),
            count_if(is_matched).alias("matched"),
            count_if(~is_matched & ~is_market_open).alias("market_closed"),
            count_if(~is_matched & is_market_open).alias("missed"),
        )
    )
    quoted_days = bars.groupBy(
        clock.to_date("datetime").alias("mention_date"), "ticker"
    ).agg(count_rows("bars"))
    return daily_counts.join(quoted_days, ["mention_date", "ticker"], "left").select(
        *daily_counts.columns[:-1],
        when(isnull("bars"), col("missed")).otherwise(0).alias("not_quoted"),
        when(isnotnull("bars"), col("missed")).otherwise(0).alias("quote_gap"),
        (col("matched") / col("mentions")).alias("match_rate"),
    )


def compute_look_back_coverage(
    mentions: DataFrame,
    bars: DataFrame,
    look_backs: Sequence[int] = (30, 60, 120, 300, 900),
) -> DataFrame:
    """Compute match counts and mean quote age for trading-hours mentions, per ticker and look-back in seconds."""
    priced_mentions = with_last_known_price(
        mentions.filter(clock.is_trading_time("created_est")), bars
    )
    quote_age = when(col("age_seconds") <= col("look_back"), col("age_seconds"))
    return (
        priced_mentions.withColumn("look_back", explode(lit(list(look_backs))))
        .groupBy("ticker", "look_back")
        .agg(
            count_rows("mentions"),
            count(quote_age).alias("matched"),
            avg(quote_age).alias("mean_age_seconds"),
        )
    )


def compute_forward_returns(
    mentions: DataFrame, bars: DataFrame, horizons: Sequence[int] = (5, 30, 60)
) -> DataFrame:
    """Compute the price and forward return at each horizon, in minutes, for every mention with a current quote."""
    bars = _materialize_prices(bars)
    mention_horizons = (
        matching.join_current_quote(
            matching.filter_to_quoted_periods(mentions, bars), bars
        )
        .select(*mentions.columns, col("quote").alias("base_quote"))
        .withColumn("horizon_minutes", explode(lit(list(horizons))))
        .withColumn(
            "later", clock.add_seconds("created_est", col("horizon_minutes") * MINUTE)
        )
    )
    return (
        matching.join_current_quote(mention_horizons, bars, at="later", how="left")
        .withColumnRenamed("quote", "later_quote")
        .withColumn("forward_return", col("later_quote") / col("base_quote") - 1)
        .drop("later", "datetime")
    )


def rank_authors_by_hit_rate(
    mentions: DataFrame, bars: DataFrame, horizon: int = 60, min_calls: int = 3
) -> DataFrame:
    """Rank authors by how often their sentiment matched the price direction over the next `horizon` minutes."""
    direction = classify_sentiment(col("sentiment"))
    directional_mentions = mentions.filter(isnotnull("author") & (direction != 0))
    gain = col("forward_return") * direction
    author_stats = (
        compute_forward_returns(directional_mentions, bars, [horizon])
        .groupBy("author")
        .agg(
            count(gain).alias("calls"),
            count_if(gain > 0).alias("hits"),
            avg(gain).alias("mean_gain"),
        )
        .filter(col("calls") >= min_calls)
        .select(
            "author",
            "calls",
            "hits",
            (col("hits") / col("calls")).alias("hit_rate"),
            "mean_gain",
        )
    )
    return with_global_row_number(
        author_stats, [desc("hit_rate"), desc("calls"), "author"]
    )


def compute_lagged_correlations(
    mentions: DataFrame, bars: DataFrame, max_lag: int = 3, min_pairs: int = 3
) -> DataFrame:
    """Correlate each ticker's hourly mean sentiment with its return `lag_hours` later."""
    hourly_sentiment = (
        mentions.groupBy(
            "ticker", clock.period_start("created_est", "hour").alias("hour")
        )
        .agg(mean_sentiment())
        .withColumn("lag_hours", explode(sequence(lit(-max_lag), lit(max_lag))))
        .withColumn("period_start", clock.add_seconds("hour", col("lag_hours") * HOUR))
    )
    return (
        hourly_sentiment.join(
            prices.compute_open_to_close_returns(bars, "hour"),
            ["ticker", "period_start"],
        )
        .groupBy("ticker", "lag_hours")
        .agg(count_rows("pairs"), aggregates.safe_corr("mean_sentiment", "return"))
        .filter(col("pairs") >= min_pairs)
    )


def summarise_overnight_mentions(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarise the mentions between the close and the next open for each overnight price gap."""
    return _with_interval_mention_stats(
        prices.compute_overnight_gaps(bars), "close_time", "open_time", mentions, DAY
    )


def summarise_outage_mentions(
    mentions: DataFrame, bars: DataFrame, min_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Summarise the mentions made during each outage found by `prices.detect_outages`."""
    return _with_interval_mention_stats(
        prices.detect_outages(bars, min_seconds), "last_bar", "next_bar", mentions, HOUR
    )


def compute_spike_returns(
    spikes: DataFrame, bars: DataFrame, max_offset: int = 2
) -> DataFrame:
    """Compute hourly and excess returns around each spike from `trends.detect_spikes`.

    Excess returns are relative to the mean return of all tickers.
    """
    returns = materialize(prices.compute_open_to_close_returns(bars, "hour"))
    market_returns = returns.groupBy("period_start").agg(
        avg("return").alias("market_return")
    )
    return (
        spikes.withColumn(
            "offset_hours", explode(sequence(lit(-max_offset), lit(max_offset)))
        )
        .withColumn(
            "period_start", clock.add_seconds("hour_start", col("offset_hours") * HOUR)
        )
        .join(returns, ["ticker", "period_start"])
        .join(market_returns, "period_start")
        .select(
            "ticker",
            "hour_start",
            "offset_hours",
            "mentions",
            "mean_sentiment",
            col("return").alias("hour_return"),
            (col("return") - col("market_return")).alias("excess_return"),
        )
    )


def backtest_overnight_sentiment(
    mentions: DataFrame, bars: DataFrame, min_mentions: int = 3
) -> DataFrame:
    """Compute the daily return of going long or short from open to close on each ticker's overnight sentiment.

    Assumes equally weighted positions and no transaction costs. `market_return` is the return of going
    long on every ticker counted in `tickers`.
    """
    bars = _materialize_prices(bars)
    daily_returns = prices.compute_open_to_close_returns(bars, "day").withColumn(
        "open_date", clock.to_date("period_start")
    )
    side = when(
        col("mentions") >= min_mentions,
        classify_sentiment(F.round("mean_sentiment", 6)),
    ).otherwise(0)
    return (
        summarise_overnight_mentions(mentions, bars)
        .join(daily_returns, ["ticker", "open_date"])
        .groupBy("open_date")
        .agg(
            count_rows("tickers"),
            count_if(side == 1).alias("bought"),
            count_if(side == -1).alias("sold"),
            avg(when(side != 0, side * col("return"))).alias("strategy_return"),
            avg("return").alias("market_return"),
        )
    )


def compute_daily_ticker_metrics(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Full outer join mention and sentiment metrics with return, volatility and drawdown, per ticker and date."""
    mention_stats = mentions.groupBy(
        "ticker", clock.to_date("created_est").alias("market_date")
    ).agg(count_rows("mentions"), *aggregates.polarity_counts(), mean_sentiment())
    daily_metrics = mention_stats.join(
        prices.compute_daily_price_metrics(bars), ["ticker", "market_date"], "full"
    )
    return daily_metrics.fillna(0, ["mentions", "positive", "negative", "bars"])


def compute_pair_correlations(
    pairs: DataFrame, bars: DataFrame, min_co_mentions: int = 5, min_periods: int = 10
) -> DataFrame:
    """Compute the correlation of five-minute returns for each pair from `co_mentions.count_pairs`.

    Returns are collected into one map per ticker and day, so the joins shuffle only one row per pair and
    day. Individual periods are exploded just before the partial aggregation.
    """
    period_seconds = 5 * MINUTE
    returns_by_period = map_from_entries(collect_list(struct("period", "return")))
    daily_return_maps = materialize(
        prices.compute_period_returns(bars, period_seconds)
        .groupBy("ticker", floor(col("period") * period_seconds / DAY).alias("day"))
        .agg(returns_by_period.alias("returns"))
    )
    paired_returns = map_zip_with(
        "returns_a", "returns_b", lambda _, a, b: struct(a.alias("a"), b.alias("b"))
    )
    return (
        pairs.filter(col("together") >= min_co_mentions)
        .join(daily_return_maps.toDF("ticker_a", "day", "returns_a"), "ticker_a")
        .join(
            daily_return_maps.toDF("ticker_b", "day", "returns_b"), ["ticker_b", "day"]
        )
        .select("ticker_a", "ticker_b", "together", inline(map_values(paired_returns)))
        .dropna(subset=["a", "b"])
        .groupBy("ticker_a", "ticker_b", "together")
        .agg(count_rows("periods"), aggregates.safe_corr("a", "b"))
        .filter(col("periods") >= min_periods)
    )


def _with_interval_mention_stats(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    mentions: DataFrame,
    bucket_seconds: int,
) -> DataFrame:
    """Add `mentions` and `mean_sentiment` for mentions strictly between each interval's `start_col` and `end_col`."""
    intervals = materialize(intervals)
    time_bucket = matching.explode_time_buckets(
        clock.to_epoch_seconds(start_col),
        clock.to_epoch_seconds(end_col),
        bucket_seconds,
    )
    mention_stats = (
        mentions.withColumn("slot", clock.period_index("created_est", bucket_seconds))
        .join(intervals.withColumn("slot", time_bucket), ["ticker", "slot"])
        .filter(
            (col("created_est") > col(start_col)) & (col("created_est") < col(end_col))
        )
        .groupBy("ticker", start_col)
        .agg(count_rows("mentions"), mean_sentiment())
    )
    enriched_intervals = intervals.join(
        mention_stats, ["ticker", start_col], "left"
    ).fillna(0, "mentions")
    return enriched_intervals.select(*intervals.columns, "mentions", "mean_sentiment")


def _materialize_prices(bars: DataFrame) -> DataFrame:
    return materialize(bars.select("ticker", "datetime", "quote"))
