"""Data quality checks on the input feeds: invalid files, late messages and ingestion lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    when,
)

from tickerpulse import schemas
from tickerpulse.functions import clock
from tickerpulse.functions.aggregates import count_rows, approx_percentiles
from tickerpulse.operators import quotes, wire
from tickerpulse.operators.frames import with_columns_once
from tickerpulse.schemas import QUOTE_FIELDS
from tickerpulse.sources.quote_csv import CSV_OPTIONS, split_lines
from tickerpulse.workspace import materialize


def validate_lines(files: DataFrame) -> DataFrame:
    """Split files (`file_path`, `content`) into one row per non-blank `line`, with a validation `status`.

    Line 0 is the header. A file without lines keeps one row of nulls. The fields are split by the same
    parser that the publisher uses.
    """
    lines = files.select(
        "file_path",
        col("content").endswith("\n").alias("complete"),
        split_lines("content").alias("lines"),
    ).select(
        "file_path", "complete", posexplode_outer("lines").alias("line_no", "line")
    )
    schema = schemas.build_string_schema([*QUOTE_FIELDS, "misfit"])
    parsed_lines = with_columns_once(
        lines,
        fields=from_csv(
            "line", schema, {**CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
        ),
    ).select(*lines.columns, "fields.*")
    is_valid_header = array(*QUOTE_FIELDS).eqNullSafe(lit(list(QUOTE_FIELDS))) & isnull(
        "misfit"
    )
    status = (
        when(
            col("line_no") == 0,
            wire.validation_status(bad_header=~col("is_the_header")),
        )
        .when(isnotnull("misfit"), "field_count")
        .otherwise(col("status"))
    )
    typed_lines = quotes.parse_quote_fields(
        parsed_lines.withColumn("is_the_header", is_valid_header)
    )
    return typed_lines.select(*lines.columns, status.alias("status"))


def filter_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the data lines from `validate_lines` that failed validation."""
    return validated_lines.filter(_is_invalid_data_line()).select(
        "file_path", "line_no", "line", "status"
    )


def build_file_report(validated_lines: DataFrame) -> DataFrame:
    """Summarise `validate_lines` output per file: data line count, invalid line count and most severe error."""
    data_line_count = count_if(col("line_no") > 0)
    invalid_line_count = count_if(_is_invalid_data_line())
    status = wire.validation_status(
        empty=count("line") == 0,
        cut=~bool_and("complete"),
        bad_header=bool_or(col("status") == "bad_header"),
        no_rows=data_line_count == 0,
        bad_rows=invalid_line_count > 0,
    )
    return validated_lines.groupBy("file_path").agg(
        data_line_count.alias("data_lines"),
        invalid_line_count.alias("bad_lines"),
        status.alias("status"),
    )


def get_arrival_times(comments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return `topic`, `appended_at` and `event_time` for the valid messages of both topics."""
    return comments.select(
        lit(wire.COMMENT_TOPIC).alias("topic"),
        "appended_at",
        col("created_est").alias("event_time"),
    ).union(quotes.select(lit(wire.QUOTE_TOPIC), "appended_at", "datetime"))


def count_late_messages(
    arrivals: DataFrame, comment_lateness: int, quote_lateness: int
) -> DataFrame:
    """Count the `arrivals` that a global watermark would drop if the topics were read once every UTC hour.

    The unpartitioned watermark window runs over one row per hour: 8,760 a year, regardless of message volume.
    """
    delivery_hour = clock.period_start(
        clock.to_local_time("appended_at", "UTC"), "hour"
    )
    message_counts = materialize(
        arrivals.groupBy(
            delivery_hour.alias("delivery_hour"), "topic", "event_time"
        ).agg(count_rows("messages"))
    )
    is_comment = col("topic") == wire.COMMENT_TOPIC
    preceding_window = Window.orderBy("delivery_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    comment_watermark = clock.add_seconds(
        F.max("newest_comment").over(preceding_window), -comment_lateness
    )
    quote_watermark = clock.add_seconds(
        F.max("newest_quote").over(preceding_window), -quote_lateness
    )
    watermarks = (
        message_counts.groupBy("delivery_hour")
        .agg(
            F.max(when(is_comment, col("event_time"))).alias("newest_comment"),
            F.max(when(~is_comment, col("event_time"))).alias("newest_quote"),
        )
        .select(
            "delivery_hour",
            when(
                comment_watermark.isNotNull() & quote_watermark.isNotNull(),
                least(comment_watermark, quote_watermark),
            ).alias("watermark"),
        )
    )
    is_late = col("event_time") <= col("watermark")
    conditions = {
        "comments": is_comment,
        "quotes": ~is_comment,
        "late_comments": is_comment & is_late,
        "late_quotes": ~is_comment & is_late,
    }
    return (
        message_counts.join(watermarks, "delivery_hour")
        .groupBy("delivery_hour", "watermark")
        .agg(
            *[
                F.sum(when(cond, col("messages")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )


def compute_ingest_lag(arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute event-to-arrival lag in seconds per topic and day. Quantile rank error is at most 1/`accuracy`."""
    arrival_time = clock.to_local_time("appended_at")
    lag = clock.seconds_between("event_time", arrival_time)
    return arrivals.groupBy(
        "topic", clock.to_date(arrival_time).alias("arrival_date")
    ).agg(
        count_rows("messages"),
        F.max(lag).alias("max_lag"),
        *approx_percentiles(lag, (50, 95, 99), accuracy),
    )


def _is_invalid_data_line() -> Column:
    return (col("line_no") > 0) & (col("status") != wire.OK)
