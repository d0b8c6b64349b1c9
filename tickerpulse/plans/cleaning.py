"""Jobs that clean raw messages, rows and files, and audit their data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickerpulse.operators import audits, comments, quotes, symbols, wire
from tickerpulse.plans.inputs import Inputs
from tickerpulse.schemas import COMMENT_FIELDS, QUOTE_FIELDS
from tickerpulse.sources.scans import ensure_parallelism
from tickerpulse.sources.symbol_csv import read_symbols, write_symbols
from tickerpulse.streaming.event_time import AllowedLateness
from tickerpulse.workspace import materialize, make_unique_path


def comments_typed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse every comment message into typed fields and a status. Invalid messages are also quarantined."""
    parsed = comments.from_messages(
        ensure_parallelism(Inputs(spark, data_dir).comment_topic.read())
    )
    return _quarantine_invalid(parsed, work_dir, "comments").select(
        "msg_offset", *COMMENT_FIELDS, "status"
    )


def quotes_typed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse every quote message into typed fields and a status. Invalid messages are also quarantined."""
    parsed = quotes.from_messages(
        ensure_parallelism(Inputs(spark, data_dir).quote_topic.read())
    )
    return _quarantine_invalid(parsed, work_dir, "quotes").select(
        "msg_offset", *QUOTE_FIELDS, "status"
    )


def quote_file_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate each incoming CSV file before it is published, and quarantine invalid lines."""
    validated = materialize(
        audits.validate_lines(
            ensure_parallelism(Inputs(spark, data_dir).table("quote_files"))
        )
    )
    _write_quarantine(audits.filter_invalid_lines(validated), work_dir, "lines")
    return audits.build_file_report(validated)


def symbol_list_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the symbol list to CSV and load it as a lookup table with one row per ticker."""
    path = make_unique_path(spark, "symbols", work_dir)
    write_symbols(Inputs(spark, data_dir).table("ticker_symbols"), path)
    return symbols.listings(read_symbols(spark, path))


def comments_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each archived comment, with its delivery and version counts."""
    return comments.get_latest_with_version_counts(Inputs(spark, data_dir).records())


def quote_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one valid price per ticker and timestamp from the quote archive, and quarantine malformed rows."""
    inputs = Inputs(spark, data_dir)
    _write_quarantine(
        quotes.get_malformed_rows(inputs.table("quote_rows")), work_dir, "quote-rows"
    )
    return inputs.bars()


def quotes_only_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw quote rows to tickers on the symbol list."""
    inputs = Inputs(spark, data_dir)
    listed_quotes = quotes.filter_listed_tickers(
        inputs.table("quote_rows"), inputs.table("ticker_symbols")
    )
    return listed_quotes.select("seq", "datetime", "ticker", "quote")


def quote_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's daily high-water mark, its lag and whether it reaches market close."""
    return quotes.compute_high_water_marks(Inputs(spark, data_dir).bars())


def late_message_audit(
    spark: SparkSession, data_dir: str, lateness: AllowedLateness = AllowedLateness()
) -> DataFrame:
    """Count the logged messages that the allowed lateness would drop, assuming hourly micro-batches."""
    return audits.count_late_messages(
        _load_arrival_times(spark, data_dir), lateness.comments, lateness.quotes
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion lag per topic, as a basis for tuning the allowed lateness."""
    return audits.compute_ingest_lag(_load_arrival_times(spark, data_dir))


def _load_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return audits.get_arrival_times(inputs.valid_comments(), inputs.valid_quotes())


def _quarantine_invalid(df: DataFrame, work_dir: str | None, label: str) -> DataFrame:
    """Quarantine invalid messages and return all rows, materializing them first to avoid parsing twice."""
    parsed = materialize(
        df.drop("key").withColumn("value", when(col("status") != wire.OK, col("value")))
    )
    _write_quarantine(wire.select_rejected(parsed), work_dir, label)
    return parsed


def _write_quarantine(df: DataFrame, work_dir: str | None, label: str) -> None:
    df.write.parquet(make_unique_path(df.sparkSession, f"quarantine-{label}", work_dir))
