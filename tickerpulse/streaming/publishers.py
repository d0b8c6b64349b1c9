"""Producers that publish API comments and quote files to their topics."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerpulse import schemas
from tickerpulse.operators import comments, quotes
from tickerpulse.sources.quote_csv import QuoteFolder
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.runner import Stream


def api_comment_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream comment records from the Parquet files that an API client writes to `path`."""
    return (
        spark.readStream.schema(schemas.API_COMMENT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def comment_publisher(
    records_df: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    start: dt.datetime,
    end: dt.datetime | None = None,
) -> Stream:
    """Publish streamed API records created between `start` (inclusive) and `end` (exclusive), in New York time."""
    return Stream(
        comments.to_messages(comments.filter_created_between(records_df, start, end)),
        topic.publish,
        checkpoint_dir,
    )


def quote_publisher(
    quote_folder: QuoteFolder, topic: Topic, checkpoint_dir: str
) -> Stream:
    """Publish every data line of every file in the watched directory as is, without validation."""
    return Stream(
        quotes.to_messages(quote_folder.stream()), topic.publish, checkpoint_dir
    )
