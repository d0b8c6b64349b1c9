"""Convert forum API records to topic messages, then parse and deduplicate them into comment tables."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, isnull, lit

from tickerpulse.functions import clock, parsing
from tickerpulse.functions.aggregates import count_rows
from tickerpulse.functions.text import fingerprint
from tickerpulse.operators import wire
from tickerpulse.operators.frames import first_per_group, with_columns_once
from tickerpulse.schemas import COMMENT_FIELDS


def with_market_time(records: DataFrame) -> DataFrame:
    """Convert API records to deliveries: `seq` and the six comment fields, in New York time."""
    return records.withColumn(
        "created_est", clock.epoch_to_clock("created_utc")
    ).select("seq", *COMMENT_FIELDS)


def filter_created_between(
    records: DataFrame, start: dt.datetime, end: dt.datetime | None = None
) -> DataFrame:
    """Return the API records created from `start` (inclusive) to `end` (exclusive), in New York time."""
    created_est = clock.epoch_to_clock("created_utc")
    created_utc = col("created_utc")
    # New York is less than a day behind UTC. The looser bounds on the stored column allow predicate pushdown.
    filtered_records = records.filter(
        (created_utc >= (start - clock.EPOCH).total_seconds())
        & (created_est >= clock.timestamp_lit(start))
    )
    if end is None:
        return filtered_records
    return filtered_records.filter(
        (created_utc < (end - clock.EPOCH).total_seconds() + clock.DAY)
        & (created_est < clock.timestamp_lit(end))
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Serialize API records as messages keyed by comment id. Null fields are included."""
    formatted_records = with_market_time(records).withColumn(
        "created_est", clock.clock_text("created_est")
    )
    return wire.encode(formatted_records, COMMENT_FIELDS, key="id", nulls=True)


def from_messages(messages: DataFrame) -> DataFrame:
    """Add the six typed comment fields and a validation `status` to every message."""
    parsed_messages = with_columns_once(
        wire.decode(messages, COMMENT_FIELDS),
        id=col("id"),
        created_est=parsing.parse_local_timestamp(col("created_est")),
    )
    status = wire.validation_status(
        malformed=col("malformed"),
        no_id=parsing.empty_to_null(col("id")).isNull(),
        bad_time=isnull("created_est"),
    )
    return parsed_messages.withColumn("score", parsing.parse_int(col("score"))).select(
        *messages.columns, *COMMENT_FIELDS, status.alias("status")
    )


def valid_comments(messages: DataFrame) -> DataFrame:
    return wire.select_valid(from_messages(messages))


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by `id`, keeping the row with the highest `seq`.

    Columns derived from the body are best added beforehand, so that the bodies never enter the shuffle.
    """
    return first_per_group(deliveries, ["id"], [desc("seq")]).drop("seq")


def get_latest_seqs(deliveries: DataFrame) -> DataFrame:
    """Return the `seq` of each comment's latest version. Only two narrow columns are read."""
    return deliveries.groupBy("id").agg(F.max("seq").alias("seq")).select("seq")


def get_latest_with_version_counts(deliveries: DataFrame) -> DataFrame:
    """Return each comment's latest version with its counts of `deliveries` and distinct body `versions`."""
    duplicate_counts = (
        deliveries.groupBy("id")
        .agg(
            count_rows("deliveries"),
            count_distinct(fingerprint("body")).alias("versions"),
        )
        .filter(col("deliveries") > 1)
    )
    return (
        get_latest_versions(deliveries)
        .join(duplicate_counts, "id", "left")
        .fillna(1, ["deliveries", "versions"])
    )


def flag_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add `is_first`, which is true for the delivery with the lowest `seq` per `id`."""
    first_seqs = (
        deliveries.groupBy("id")
        .agg(F.min("seq").alias("seq"))
        .select("seq", lit(True).alias("is_first"))
    )
    return deliveries.join(first_seqs, "seq", "left").fillna(False, "is_first")
