"""Working folders on storage that every executor shares, below `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.sources.files import Location

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def make_unique_name(prefix: str) -> str:
    """Return a name that starts with `prefix` and is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    Local sessions fall back to a temporary directory. On a cluster the setting is required,
    because a local temporary directory is not shared between nodes.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_temp_root(spark)


def make_unique_path(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Return a unique output path for one run under `parent_dir`, which defaults to the checkpoint root."""
    path = f"{parent_dir or get_checkpoint_root(spark)}/{make_unique_name(prefix)}"
    logger.info("writing to %s", path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back. The files are kept until the application exits.

    Use this for results that are read more than once or feed the next iteration of a loop. Unlike a
    cache, the table survives executor loss, and its actual size lets Spark decide whether to broadcast it.
    """
    return _write_and_reload(
        rows, rows.sparkSession, _new_scratch_path(rows.sparkSession)
    )


@contextmanager
def temporary_table(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits. Intended for long-running streams.

    The table is read back using `spark`, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    path = _new_scratch_path(spark)
    try:
        yield _write_and_reload(rows, spark, path)
    finally:
        Location(spark, path).remove()


def make_rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for loops that deletes the previous table after writing each new one."""
    written_locations: list[Location] = []

    def materialize_next(rows: DataFrame) -> DataFrame:
        path = _new_scratch_path(rows.sparkSession)
        materialized_df = _write_and_reload(rows, rows.sparkSession, path)
        if written_locations:
            written_locations.pop().remove()
        written_locations.append(Location(rows.sparkSession, path))
        return materialized_df

    return materialize_next


def _write_and_reload(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_get_scratch_dir(spark, get_checkpoint_root(spark))}/{make_unique_name('step')}"


@cache
def _get_temp_root(spark: SparkSession) -> str:
    root = Location(spark, "file:" + tempfile.mkdtemp(prefix="tickerpulse-"))
    root.remove_at_exit()
    return str(root)


@cache
def _get_scratch_dir(spark: SparkSession, root: str) -> str:
    scratch_dir = (Location(spark, root) / make_unique_name("scratch")).ensure_folder()
    scratch_dir.remove_at_exit()
    return str(scratch_dir)
