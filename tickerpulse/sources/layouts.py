"""Schemas and partition layouts of the tables that the jobs maintain."""

from tickerpulse import schemas
from tickerpulse.sources.tables import TableLayout, daily_log_layout

# Every fact that the stream emits.
FACT_LOG = daily_log_layout("facts", schemas.FACT_SCHEMA, "datetime")
# The latest fact per ticker and hour. Partitions hold at most 744 rows, so upsert cost is independent of table size.
HOURLY_FACTS = TableLayout(
    "hourly_facts", schemas.FACT_SCHEMA, ("ticker", "year", "month"), ("day", "hour")
)
# Provisional facts in the keyed table, and the rows that they overwrote.
OPEN_FACTS = TableLayout("open_facts", schemas.FACT_SCHEMA)
# All historical facts. Daily partitions are similar in size, whereas ticker partitions would be skewed.
DAILY_FACTS = TableLayout(
    "daily_facts", schemas.FACT_SCHEMA, ("year", "month", "day"), ("ticker", "datetime")
)

EARLY_MATCHES = TableLayout(
    "early_matches",
    f"{schemas.COMMENT_SCHEMA}, final string, ticker string, datetime timestamp_ntz, quote float",
)
UNMATCHED_MENTIONS = TableLayout(
    "unmatched_mentions", "id string, created_est timestamp_ntz, symbol string"
)
REJECTED_MESSAGES = TableLayout(
    "rejected_messages", "topic string, msg_offset bigint, value binary, status string"
)

LANDED_COMMENTS = TableLayout(
    "landed_comments", f"{schemas.COMMENT_SCHEMA}, msg_offset bigint"
)
RAW_QUOTES = TableLayout(
    "raw_quotes",
    f"msg_offset bigint, {schemas.build_string_schema(schemas.QUOTE_FIELDS)}",
)
LOADED_BARS = daily_log_layout(
    "loaded_bars",
    "run_date date, ticker string, datetime timestamp_ntz, polled_at timestamp_ntz, quote double, "
    "recovered boolean",
    "run_date",
)

LISTED_MENTIONS = TableLayout(
    "listed_mentions",
    f"{schemas.COMMENT_SCHEMA}, final string, symbol string, name string, sector string, venue string, "
    "sentiment double",
)
MENTIONS = TableLayout(
    "mentions",
    "id string, ticker string, author string, created_est timestamp_ntz, score int, occurrences bigint, "
    "sentiment double",
    partition_by=("event_date",),
    sort_by=("id",),
    derived={"event_date": "CAST(created_est AS DATE)"},
)

HOURLY_RANKING = TableLayout(
    "hourly_ranking",
    "hour_start timestamp_ntz, position int, symbol string, mentions bigint, mean_sentiment double",
)
SENTIMENT_WINDOWS = TableLayout(
    "sentiment_windows",
    "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, mentions bigint, "
    "positive bigint, negative bigint, mean_sentiment double",
)
PERIOD_TOTALS = TableLayout(
    "period_totals",
    "unit string, period_start date, symbol string, mentions bigint, mean_sentiment double, "
    "last_mention timestamp_ntz, sentiment_sum double, last_delivery string",
    partition_by=("period_month",),
    sort_by=("unit", "period_start", "symbol"),
    derived={"period_month": "trunc(period_start, 'month')"},
)
TICKER_BOARD = TableLayout(
    "ticker_board",
    "ticker string, quote double, quote_time timestamp_ntz, mentions bigint, last_mention timestamp_ntz, "
    "heat double, sentiment double, quote_offset bigint, last_delivery string",
    partition_by=("bucket",),
    sort_by=("ticker",),
    derived={"bucket": "pmod(hash(ticker), 8)"},
)

BURSTS = TableLayout(
    "bursts",
    "symbol string, first_at timestamp_ntz, last_at timestamp_ntz, mentions bigint, authors bigint, "
    "mean_sentiment double",
)

PRICE_ALERTS = TableLayout(
    "price_alerts",
    "ticker string, datetime timestamp_ntz, quote double, previous_quote double, move double, "
    "mentions bigint, mean_sentiment double",
)
