"""Streaming sinks.

A sink is a function that takes a micro-batch DataFrame and its batch ID. After a failure, the last batch is
replayed with the same ID. `Table.append` and `Topic.publish` are also sinks. Wrap a sink in `staged_sink`
if it does not read all of its rows exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.workspace import temporary_table

Sink = Callable[[DataFrame, str], None]


def connector_sink(source: str, **options: str) -> Sink:
    """Append through any Spark data source, such as 'jdbc' or 'org.apache.spark.sql.cassandra'.

    A replayed batch is written again, so the target store should upsert by key.
    """
    return (
        lambda df, _batch_id: df.write.format(source)
        .options(**options)
        .mode("append")
        .save()
    )


def staged_sink(spark: SparkSession, sink: Sink) -> Sink:
    """Stage each batch as a temporary table in the `spark` session and pass it to `sink` if non-empty.

    A stateful stream's batch must be read exactly once, and its session has adaptive query execution disabled.
    Staging lets the wrapped sink read the batch partially or repeatedly, and enables skew join optimisation.
    """

    def write(batch_df: DataFrame, batch_id: str) -> None:
        with temporary_table(batch_df, spark) as staged_df:
            if not staged_df.isEmpty():
                sink(staged_df, batch_id)

    return write


def console_sink(spark: SparkSession, num_rows: int = 20) -> Sink:
    """Print the row count and the first `num_rows` rows of each batch."""

    def show(df: DataFrame, batch_id: str) -> None:
        print(f"Delivery {batch_id}: {df.count()} rows")
        df.show(num_rows)

    return staged_sink(spark, show)


def fan_out_sink(spark: SparkSession, *sinks: Sink) -> Sink:
    """Compute each batch once and write it to each sink in order."""

    def write(df: DataFrame, batch_id: str) -> None:
        for sink in sinks:
            sink(df, batch_id)

    return staged_sink(spark, write)


def after(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Apply `transform` to each batch before passing it to `sink`."""
    return lambda df, batch_id: sink(transform(df), batch_id)
