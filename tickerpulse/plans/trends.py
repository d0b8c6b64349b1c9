"""Batch and streaming jobs that track ticker mention volume and sentiment.

For `input_ended`, see `plans.results`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerpulse.operators import comments, mention_table, sketches, trends
from tickerpulse.plans.inputs import Inputs
from tickerpulse.sources import layouts
from tickerpulse.sources.tables import Table
from tickerpulse.streaming import trends as live
from tickerpulse.streaming.alerts import price_alert_stream
from tickerpulse.streaming.board import BOARD_COLUMNS, board_stream
from tickerpulse.streaming.bursts import burst_stream
from tickerpulse.streaming.provisional import run_into_log
from tickerpulse.streaming.runner import run
from tickerpulse.workspace import materialize, make_unique_path


def symbol_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed tickers mentioned in each current comment, the base table for the trend jobs."""
    return Inputs(spark, data_dir).mentions().select(*mention_table.MENTION_COLUMNS)


def mention_edit_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load mentions from each comment's first delivery, merge in all later deliveries, and return the diff."""
    job_dir = work_dir or make_unique_path(spark, "mention-merge")
    table = Table(spark, f"{job_dir}/mentions", layouts.MENTIONS).create()
    enriched = Inputs(spark, data_dir).deliveries(tickers=True, scored=True)
    deliveries = materialize(
        comments.flag_first_deliveries(
            enriched.drop("permalink", "body", "tokens", "final")
        )
    )
    mention_table.merge_deliveries(table, deliveries.filter("is_first"))
    initial_snapshot = materialize(table.read())
    mention_table.merge_deliveries(table, deliveries.filter(~col("is_first")))
    return mention_table.diff_mentions(initial_snapshot, table.read())


def trending_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned tickers per hour, day, week and month, with their sentiment."""
    return trends.rank_tickers_by_mentions(Inputs(spark, data_dir).mentions())


def trending_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten tickers by distinct authors, so no single account can inflate the ranking."""
    return trends.rank_tickers_by_authors(Inputs(spark, data_dir).mentions())


def ticker_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series of mentions and sentiment per ticker, with 24-hour rolling metrics."""
    return trends.build_hourly_series(Inputs(spark, data_dir).mentions())


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a ticker's mentions far exceed its same-hour baseline from the previous week."""
    return trends.detect_spikes(Inputs(spark, data_dir).mentions())


def sector_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily mentions and sentiment at the ticker, sector and market levels."""
    inputs = Inputs(spark, data_dir)
    return trends.roll_up_by_sector(inputs.mentions(), inputs.listings())


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each ticker's distinct authors per day, week and month from stored daily sketches."""
    path = make_unique_path(spark, "author-sketches", work_dir)
    daily_sketches = sketches.build_daily_author_sketches(
        Inputs(spark, data_dir).mentions(scored=False)
    )
    daily_sketches.write.parquet(path)
    return sketches.estimate_distinct_authors(
        spark.read.schema(daily_sketches.schema).parquet(path)
    )


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly sentiment quantiles for each ticker."""
    return sketches.estimate_sentiment_quantiles(Inputs(spark, data_dir).mentions())


def stream_trending_hourly(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Return the ten most mentioned symbols per hour in the comment stream."""
    inputs = Inputs(spark, data_dir)
    job_dir = work_dir or make_unique_path(spark, "hourly-ranking")
    table = Table(spark, f"{job_dir}/ranking", layouts.HOURLY_RANKING).create()
    stream = live.hourly_ranking(inputs.talk(), table.append, f"{job_dir}/progress")
    run_into_log(stream, table, input_ended)
    return table.read()


def stream_sliding_sentiment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Compute each symbol's sentiment in the comment stream over 15-minute windows with a 5-minute slide."""
    inputs = Inputs(spark, data_dir)
    job_dir = work_dir or make_unique_path(spark, "sliding-sentiment")
    table = Table(spark, f"{job_dir}/windows", layouts.SENTIMENT_WINDOWS).create()
    stream = live.sliding_sentiment(inputs.talk(), table.append, f"{job_dir}/progress")
    run_into_log(stream, table, input_ended)
    return table.read()


def stream_period_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain running daily, weekly and monthly totals per symbol, including arbitrarily late comments."""
    inputs = Inputs(spark, data_dir)
    job_dir = work_dir or make_unique_path(spark, "period-totals")
    table = Table(spark, f"{job_dir}/totals", layouts.PERIOD_TOTALS).create()
    run(live.period_totals(inputs.talk(), table, f"{job_dir}/progress"))
    return table.read().select(*live.PERIOD_COLUMNS)


def stream_ticker_board(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a live board of each ticker's latest price and time-decayed sentiment."""
    inputs = Inputs(spark, data_dir)
    job_dir = work_dir or make_unique_path(spark, "board")
    table = Table(spark, f"{job_dir}/board", layouts.TICKER_BOARD).create()
    run(board_stream(inputs.talk(), inputs.quote_topic, table, f"{job_dir}/progress"))
    return table.read().select(*BOARD_COLUMNS)


def stream_ticker_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Sessionise each symbol's mentions in the comment stream into bursts of continuous activity."""
    inputs = Inputs(spark, data_dir)
    job_dir = work_dir or make_unique_path(spark, "bursts")
    table = Table(spark, f"{job_dir}/bursts", layouts.BURSTS).create()
    stream = burst_stream(inputs.talk(), table.append, f"{job_dir}/progress")
    run_into_log(stream, table, input_ended)
    return table.read()


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Emit an alert when a streamed price jumps by 1 percent, with mention metrics for the preceding 15 minutes."""
    inputs = Inputs(spark, data_dir)
    job_dir = work_dir or make_unique_path(spark, "alerts")
    table = Table(spark, f"{job_dir}/alerts", layouts.PRICE_ALERTS).create()
    stream = price_alert_stream(
        inputs.talk(), inputs.quote_topic, table.append, f"{job_dir}/progress"
    )
    run_into_log(stream, table, input_ended)
    return table.read()
