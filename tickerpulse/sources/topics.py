"""Message topics backed by Kafka or by a folder of Parquet files.

Both implementations return rows matching `schemas.MESSAGE_SCHEMA`, for streaming or batch reads.
"""

import re
import threading
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from tickerpulse import schemas
from tickerpulse.sources.files import Location
from tickerpulse.sources.scans import ensure_parallelism
from tickerpulse.workspace import make_unique_name


class Topic(Protocol):
    spark: SparkSession

    @property
    def limits_deliveries(self) -> bool:
        """Whether a rate limit may split the available messages across several micro-batches."""

    def create(self) -> "Topic":
        """Initialize the topic so it can be read before anything is published."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def publish(self, messages: DataFrame, batch_id: str) -> None:
        """Append rows with `key`, `value` and `origin` columns. Usable as a streaming sink."""


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a Kafka topic for `kafka://host:port,host:port/name`, or a folder topic for any other address."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"))
    return FolderTopic(spark, address)


class FolderTopic:
    """A folder-backed topic. Supports a single publishing application and any number of concurrent readers."""

    _DELIVERY_FOLDER = re.compile(r"\d{19}-(.+)")

    def __init__(
        self, spark: SparkSession, folder: str, files_per_delivery: int | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._files_per_delivery = files_per_delivery
        self._publishing = threading.Lock()

    @property
    def limits_deliveries(self) -> bool:
        return bool(self._files_per_delivery)

    def create(self) -> "FolderTopic":
        self.folder.ensure_folder()
        return self

    def read(self) -> DataFrame:
        return self._load(self.spark.read, self.folder)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream
        if self._files_per_delivery:
            reader = reader.option("maxFilesPerTrigger", self._files_per_delivery)
        return ensure_parallelism(
            self._load(reader, self.folder), sized_like=self.read()
        )

    def publish(self, messages: DataFrame, batch_id: str) -> None:
        """Write a micro-batch to its own subfolder. The write is atomic and idempotent."""
        with self._publishing:
            published = [
                match
                for match in map(self._DELIVERY_FOLDER.fullmatch, self.folder.names())
                if match
            ]
            if any(match[1] == batch_id for match in published):
                return
            start_offset = self._next_offset(published[-1][0] if published else None)
            staging_dir = self.folder / make_unique_name("_staged")
            messages.select(
                (monotonically_increasing_id() + start_offset).alias("msg_offset"),
                "key",
                "value",
                current_timestamp().alias("appended_at"),
                "origin",
            ).write.parquet(str(staging_dir))
            staging_dir.move_to(self.folder / f"{start_offset:019d}-{batch_id}")

    def _next_offset(self, latest_dir: str | None) -> int:
        if not self.folder.names():
            return 0
        latest_messages = self._load(
            self.spark.read, self.folder / latest_dir if latest_dir else self.folder
        )
        max_offset = latest_messages.agg(F.max("msg_offset")).first()[0]
        return max(max_offset or 0, int(latest_dir[:19]) if latest_dir else 0) + 1

    @staticmethod
    def _load(reader, location: Location) -> DataFrame:
        return (
            reader.schema(schemas.MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(str(location))
        )


class KafkaTopic:
    """A Kafka-backed topic. Requires the `spark-sql-kafka` package.

    Publishing is at-least-once: a micro-batch may be written again after a failure. The comment and quote
    consumers deduplicate messages, so their results are unaffected.
    """

    MAX_PARTITIONS = 1 << 20

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        self.read_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        self.write_options = {"kafka.bootstrap.servers": servers, "topic": name}

    @property
    def limits_deliveries(self) -> bool:
        return "maxOffsetsPerTrigger" in self.read_options

    def create(self) -> "KafkaTopic":
        """No-op: topics are created on the brokers."""
        return self

    def read(self) -> DataFrame:
        return self.from_records(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self) -> DataFrame:
        return self.from_records(
            self.spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def publish(self, messages: DataFrame, batch_id: str) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    @classmethod
    def from_records(cls, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. `msg_offset` is unique per topic and preserves per-partition order."""
        origin_headers = F.filter("headers", lambda header: header["key"] == "origin")
        limit_error = raise_error(
            f"a topic of over {cls.MAX_PARTITIONS} partitions has no unique message offsets"
        )
        partition = when(
            col("partition") < cls.MAX_PARTITIONS, col("partition")
        ).otherwise(limit_error)
        return records.select(
            (col("offset") * cls.MAX_PARTITIONS + partition).alias("msg_offset"),
            "key",
            "value",
            col("timestamp").alias("appended_at"),
            get(origin_headers, 0)["value"].cast("string").alias("origin"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the schema expected by the Kafka writer."""
        header = struct(
            lit("origin").alias("key"), col("origin").cast("binary").alias("value")
        )
        return messages.select(
            "key", "value", when(isnotnull("origin"), array(header)).alias("headers")
        )
