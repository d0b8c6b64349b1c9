"""Jobs that analyse prices and their relationship to ticker mentions and sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import co_mentions, market, prices, trends
from tickerpulse.plans.inputs import Inputs


def quote_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute, hourly and daily candles."""
    return prices.build_candles(Inputs(spark, data_dir).bars())


def quote_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled price and its staleness for every trading minute of each quoted ticker and date."""
    return prices.fill_trading_minutes(Inputs(spark, data_dir).bars())


def mention_asof_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each mention to the last known price, including overnight, at weekends and in quote gaps."""
    inputs = Inputs(spark, data_dir)
    return market.with_last_known_price(inputs.mentions(scored=False), inputs.bars())


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mentions left unmatched by the one-minute quote join, by day, ticker and reason."""
    inputs = Inputs(spark, data_dir)
    return market.compute_match_coverage(inputs.mentions(scored=False), inputs.bars())


def look_back_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match coverage and quote staleness for look-back windows shorter and longer than one minute."""
    inputs = Inputs(spark, data_dir)
    return market.compute_look_back_coverage(
        inputs.mentions(scored=False), inputs.bars()
    )


def quote_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mentions and price moves during halts and feed failures (ten minutes or more without a quote)."""
    inputs = Inputs(spark, data_dir)
    return market.summarise_outage_mentions(inputs.mentions(), inputs.bars())


def mention_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 5, 30 and 60 minutes after each mention."""
    inputs = Inputs(spark, data_dir)
    return market.compute_forward_returns(inputs.mentions(), inputs.bars()).select(
        "id",
        "ticker",
        "horizon_minutes",
        "created_est",
        "sentiment",
        "base_quote",
        "later_quote",
        "forward_return",
    )


def author_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by how often their sentiment matched the price direction over the next hour."""
    inputs = Inputs(spark, data_dir)
    return market.rank_authors_by_hit_rate(inputs.mentions(), inputs.bars())


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between each ticker's hourly sentiment and hourly returns."""
    inputs = Inputs(spark, data_dir)
    return market.compute_lagged_correlations(inputs.mentions(), inputs.bars())


def overnight_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mentions between consecutive trading days with the price gap at the next open."""
    inputs = Inputs(spark, data_dir)
    return market.summarise_overnight_mentions(inputs.mentions(), inputs.bars())


def overnight_sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading each day on the previous night's sentiment, with the market as the benchmark."""
    inputs = Inputs(spark, data_dir)
    return market.backtest_overnight_sentiment(inputs.mentions(), inputs.bars())


def spike_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-relative returns for the hours before, during and after each mention spike."""
    inputs = Inputs(spark, data_dir)
    return market.compute_spike_returns(
        trends.detect_spikes(inputs.mentions()), inputs.bars()
    )


def daily_buzz_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily mention volume, sentiment disagreement, return, volatility and drawdown."""
    inputs = Inputs(spark, data_dir)
    return market.compute_daily_ticker_metrics(inputs.mentions(), inputs.bars())


def co_mention_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the price movements of co-mentioned ticker pairs."""
    inputs = Inputs(spark, data_dir)
    pairs = co_mentions.count_pairs(
        co_mentions.build_baskets(inputs.current_comments(tickers=True))
    )
    return market.compute_pair_correlations(pairs, inputs.bars())
