"""Spark session configuration for the jobs. The library also works with any caller-provided session."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split join partitions skewed by popular tickers, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state buffers hours of comments, so keep it on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("tickerpulse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the configuration of `spark` into a new session and apply `settings`, leaving `spark` unchanged."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder that reuses a running session can add core settings to it, which cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_disk_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a RocksDB state store with bounded memory, or an empty dict if a provider is already set."""
    provider_key = f"{_STATE_STORE_PREFIX}.providerClass"
    with _settings_lock:
        if spark.conf.get(provider_key, None):
            return {}
    return {
        provider_key: DEFAULT_SETTINGS[provider_key],
        f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "192",
        f"{_STATE_STORE_PREFIX}.rocksdb.writeBufferSizeMB": "16",
        # Each partition has several state stores, and each would otherwise preallocate megabytes of disk.
        f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    }


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set. Streams started in the block retain them."""
    with _settings_lock:
        missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
        try:
            for name in missing_keys:
                spark.conf.set(name, settings[name])
            yield
        finally:
            for name in missing_keys:
                spark.conf.unset(name)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind another session's DataFrame to `spark`, so streams started on it appear in `spark.streams`."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
