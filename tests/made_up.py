"""Builders for small test inputs. All comments, accounts, tickers and corrupt messages are synthetic."""

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerpulse.operators.downloads import PRICE_FIELDS
from tickerpulse.plans.inputs import SCHEMAS
from tickerpulse.schemas import QUOTE_FIELDS

NEW_YORK = ZoneInfo("America/New_York")
WATCHED_TICKERS = ("ZORQ", "VUXL", "ZORQ.B")

_MESSAGE_SCHEMA = "msg_offset bigint, key binary, value binary, appended_at timestamp"
_TICKER_STRUCT_TEMPLATE = (
    "struct<" + ", ".join(f"`{ticker}` {{0}}" for ticker in WATCHED_TICKERS) + ">"
)
TABLE_SCHEMAS = {
    **SCHEMAS,
    "comment_topic": _MESSAGE_SCHEMA,
    "quote_topic": _MESSAGE_SCHEMA,
    "quote_downloads": "polled_at timestamp_ntz, datetime timestamp_ntz, "
    + "".join(
        f"{name} {_TICKER_STRUCT_TEMPLATE.format('double')}, " for name in PRICE_FIELDS
    )
    + f"volume {_TICKER_STRUCT_TEMPLATE.format('bigint')}",
}

STOP_WORDS = ["the", "is", "IT", "a", "not", "very", "but", "don", "t", "don't"]
LEXICON = {
    "good": 1.9,
    "great": 3.1,
    "bad": -2.5,
    "crash": -3.1,
    "meh": -0.1,
    "flat": 0.0,
    "rocket": 1.2,
    "rocket fuel": 2.8,
    "rocket fuel leak": -2.0,
    "fuel leak": -1.4,
    "super": 2.0,
    "nothing": -0.5,
    "k": 0.7,
    ":)": 2.0,
    "🚀": 2.2,
}
MODIFIERS = {
    "really": "booster",
    "super": "booster",
    "very": "booster",
    "barely": "dampener",
    "never": "negator",
    "not": "negator",
    "nothing": "negator",
    "without": "negator",
}
SYMBOLS = [
    ("ZORQ", 'Zorq "Chips", Inc.', "chips", "east"),
    ("ZORQ", "Zorq Holding", None, "west"),
    (" vuxl ", "Vuxl Société\\", "energy", ""),
    ("QUMB", " Qumb\nLabs ", "", None),
    ("QUMB", " Qumb\nLabs ", "", None),
    ("MOON", "Moon", "energy", "east"),
    ("IT", "It", "chips", "east"),
    ("ZORQ.B", "Zorq B", "chips", "east"),
    ("K", "Kay", "banks", "west"),
    ("007", "Bond House", "banks", "west"),
    ("NULL", "null", "NA", "\\N"),
    ("#TAG", "#1", "banks", "west"),
    (None, "Nameless", "banks", "west"),
    ("  ", "Blank", "banks", "west"),
    (None, None, None, None),
]


def local_time(text: str) -> dt.datetime:
    """Parse a wall-clock time. The date defaults to Monday, 2 October 2023."""
    return dt.datetime.fromisoformat(text if "-" in text else f"2023-10-02 {text}")


def to_utc(time: dt.datetime) -> dt.datetime:
    return time.replace(tzinfo=NEW_YORK).astimezone(dt.timezone.utc)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows. `schema` is either a DDL string or the name of an input table."""
    path = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows), path)
    return spark.read.parquet(path)


def append_rows(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Add a Parquet file to an input table atomically, so a running stream can safely watch the directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    file_name = f"{uuid.uuid4().hex}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[table_name], rows), table_dir / f"_{file_name}"
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_lookup_tables(data_dir: Path) -> None:
    append_rows(data_dir, "stop_words", zip(STOP_WORDS))
    append_rows(data_dir, "sentiment_lexicon", LEXICON.items())
    append_rows(data_dir, "sentiment_modifiers", MODIFIERS.items())
    append_rows(data_dir, "ticker_symbols", SYMBOLS)


def make_comment_row(
    seq: int,
    comment_id: str,
    time: dt.datetime,
    body: str | None,
    author: str | None = "ann",
) -> tuple:
    """Build a `forum_comments` row."""
    return (
        seq,
        comment_id,
        author,
        to_utc(time).timestamp(),
        1,
        f"/f/floor/comments/t1/talk/{comment_id}/",
        body,
    )


def make_comment_json(
    comment_id: object, time: object, body: object, **overrides: object
) -> str:
    defaults = {
        "id": comment_id,
        "author": "ann",
        "created_est": str(time),
        "score": 1,
        "permalink": "/p",
        "body": body,
    }
    return json.dumps(defaults | overrides)


def make_quote_fields(
    time: dt.datetime, ticker: str | None, price: object, **fields: object
) -> dict[str, object]:
    return (
        dict(
            zip(
                QUOTE_FIELDS,
                [str(time), ticker, str(price), *map(str, time.timetuple()[:6])],
            )
        )
        | fields
    )


def make_quote_json(
    time: dt.datetime, ticker: str | None, price: object, **fields: object
) -> str:
    return json.dumps(make_quote_fields(time, ticker, price, **fields))


def message(
    offset: int, value: str | None, arrival: dt.datetime = local_time("12:00")
) -> tuple:
    return offset, None, None if value is None else value.encode(), to_utc(arrival)


def make_download_row(
    polled_at: dt.datetime, bar_time: dt.datetime, *close_prices: float | None
) -> tuple:
    """Build a `quote_downloads` row from close prices in `WATCHED_TICKERS` order. With no prices, its structs are null."""
    prices = dict(zip(WATCHED_TICKERS, close_prices)) or None
    return (
        polled_at,
        bar_time,
        *[prices] * len(PRICE_FIELDS),
        prices and dict.fromkeys(WATCHED_TICKERS, bar_time.minute),
    )


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
