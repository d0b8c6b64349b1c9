"""Jobs that publish comments and quotes to their topics and monitor the published messages."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerpulse.functions.parsing import parse_int
from tickerpulse.operators import downloads, quotes, wire
from tickerpulse.operators.sentiment import Scoring
from tickerpulse.plans.inputs import Inputs
from tickerpulse.schemas import COMMENT_FIELDS, QUOTE_FIELDS
from tickerpulse.sources import layouts
from tickerpulse.sources.quote_csv import QuoteFolder, extract_file_no, extract_run_date
from tickerpulse.sources.scans import ensure_parallelism
from tickerpulse.sources.tables import Table
from tickerpulse.sources.topics import FolderTopic
from tickerpulse.streaming import monitors, publishers
from tickerpulse.streaming.quote_feed import QuoteFeed
from tickerpulse.streaming.runner import run, run_for
from tickerpulse.workspace import make_unique_path, make_unique_name

FIRST_MARKET_OPEN = dt.datetime(2023, 10, 9, 9, 30)


def comment_publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: dt.datetime = FIRST_MARKET_OPEN,
) -> DataFrame:
    """Publish the API comments created since `start` as keyed JSON messages, and read them back."""
    work = work_dir or make_unique_path(spark, "comment-feed")
    records = publishers.api_comment_stream(
        spark, Inputs(spark, data_dir).path("forum_comments")
    )
    topic = FolderTopic(spark, f"{work}/comment_topic").create()
    run(publishers.comment_publisher(records, topic, f"{work}/progress", start))
    return (
        wire.decode(ensure_parallelism(topic.read()), COMMENT_FIELDS)
        .withColumn("score", parse_int(col("score")))
        .select(col("key").cast("string"), col("value").cast("string"), *COMMENT_FIELDS)
    )


def quote_download_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write bars newer than each day's high-water mark to CSV files, and read back all rows loaded so far."""
    work = work_dir or make_unique_path(spark, "quote-load")
    feed = _create_quote_feed(spark, data_dir, work, stop_at_close=False)
    feed.load()
    stored = feed.files.read().withColumn("price", col("quote").try_cast("double"))
    parsed = quotes.parse_quote_fields(stored).withColumn("quote", col("price"))
    return parsed.select(
        extract_run_date("origin").alias("run_date"),
        extract_file_no("origin").alias("file_no"),
        *QUOTE_FIELDS,
    )


def quote_file_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore the archived quote files to a watched directory, publish their lines, and read them back."""
    work = work_dir or make_unique_path(spark, "quote-files")
    files = QuoteFolder(spark, f"{work}/quote_files")
    files.restore(Inputs(spark, data_dir).table("quote_files"))
    topic = FolderTopic(spark, f"{work}/quote_topic").create()
    run(publishers.quote_publisher(files, topic, f"{work}/progress"))
    return topic.read().select(col("value").cast("string"))


def quote_feed_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stop_at_close: bool = True,
) -> DataFrame:
    """Stage downloads as CSV, publish them to the quote topic until each day's market close, and read them back."""
    work = work_dir or make_unique_path(spark, "quote-feed")
    feed = _create_quote_feed(spark, data_dir, work, stop_at_close)
    topic = FolderTopic(spark, f"{work}/quote_topic").create()
    feed.publish(topic, f"{work}/progress")
    published = quotes.from_messages(topic.read()).withColumn(
        "run_date", extract_run_date("origin")
    )
    return published.join(feed.runs(), "run_date").select(
        "run_date", *QUOTE_FIELDS, "stopped_at_close"
    )


def quote_load_per_ticker_mark(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load downloads into a table using a per-ticker high-water mark, so lagging tickers lose no bars."""
    work = work_dir or make_unique_path(spark, "ticker-marks")
    table = Table(spark, f"{work}/loaded_bars", layouts.LOADED_BARS).create()
    quote_downloads = Inputs(spark, data_dir).table("quote_downloads")
    table.append(
        downloads.load_by_ticker_high_water_mark(quote_downloads, table.read()),
        make_unique_name("load"),
    )
    return table.read()


def download_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all fields of the wide downloads to long format, keeping the latest revision of each bar."""
    return downloads.get_latest_bar_revisions(
        Inputs(spark, data_dir).table("quote_downloads")
    )


def quote_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seconds: float | None = None,
) -> DataFrame:
    """Consume the quote topic until caught up, or for `seconds`, and store each message as nine raw fields."""
    work = work_dir or make_unique_path(spark, "quote-monitor")
    table = Table(spark, f"{work}/raw_quotes", layouts.RAW_QUOTES).create()
    run_for(
        seconds,
        monitors.quote_monitor(
            Inputs(spark, data_dir).quote_topic, table.append, f"{work}/progress"
        ),
    )
    return table.read()


def symbol_mention_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seconds: float | None = None,
    make_scorer: Scoring | None = None,
) -> DataFrame:
    """Consume the comment topic until caught up, or for `seconds`, and store deduplicated mentions with listings."""
    inputs = Inputs(spark, data_dir)
    work = work_dir or make_unique_path(spark, "mention-monitor")
    table = Table(spark, f"{work}/mentions", layouts.LISTED_MENTIONS).create()
    scoring = make_scorer or inputs.rules
    monitor = monitors.mention_monitor(
        inputs.comment_topic,
        inputs.table("ticker_symbols"),
        inputs.stop_words,
        scoring,
        table.append,
        f"{work}/progress",
    )
    run_for(seconds, monitor)
    return table.read()


def stream_comment_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the comment topic into a table, keeping the first valid message for each comment."""
    work = work_dir or make_unique_path(spark, "comment-landing")
    table = Table(spark, f"{work}/comments", layouts.LANDED_COMMENTS).create()
    run(
        monitors.comment_landing(
            Inputs(spark, data_dir).comment_topic, table, f"{work}/progress"
        )
    )
    return table.read()


def _create_quote_feed(
    spark: SparkSession, data_dir: str, work: str, stop_at_close: bool
) -> QuoteFeed:
    files = QuoteFolder(spark, f"{work}/quote_files")
    return QuoteFeed(
        lambda: Inputs(spark, data_dir).table("quote_downloads"), files, stop_at_close
    )
