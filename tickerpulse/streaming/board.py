"""Live board with the latest price and exponentially decayed sentiment for each ticker.

Decayed summaries are mergeable: decay the older one to the newer one's timestamp, then combine them.
Each stored row is such a summary, so the board needs no history and tolerates out-of-order messages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, pmod, struct

from tickerpulse.functions import clock
from tickerpulse.operators import quotes
from tickerpulse.sources import sinks
from tickerpulse.sources.tables import Table
from tickerpulse.sources.topics import Topic
from tickerpulse.streaming.mentions import MentionSource, select_mentions
from tickerpulse.streaming.runner import Stream
from tickerpulse.workspace import temporary_table

BOARD_COLUMNS = (
    "ticker",
    "quote",
    "quote_time",
    "mentions",
    "last_mention",
    "heat",
    "sentiment",
)


def board_stream(
    mention_source: MentionSource,
    quote_topic: Topic,
    table: Table,
    progress_dir: str,
    half_life: int = clock.HOUR,
    dedup_ttl: int | None = None,
) -> Stream:
    """Upsert one row per ticker into `table` from the mention and quote streams.

    A mention's weight halves every `half_life` seconds. For `dedup_ttl`, see `deduplicate_comments`.
    """
    prices = quotes.valid_quotes(quote_topic.stream()).select(
        "ticker",
        "quote",
        col("datetime").alias("quote_time"),
        col("msg_offset").alias("quote_offset"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
            # Each row records the last batch applied to it, so a retried batch is not double-counted.
            already_applied = existing.filter(col("last_delivery") == batch_id)
            pending = updates.join(already_applied, "ticker", "left_anti")
            return _merge_summaries(existing.unionByName(pending), half_life, batch_id)

        mentions = select_mentions(
            mention_source.without_text(batch_df.filter(isnull("ticker"))), "sentiment"
        )
        quotes_df = batch_df.filter(isnotnull("ticker")).select(*prices.columns)
        events = quotes_df.unionByName(
            mentions.withColumnRenamed("symbol", "ticker"), allowMissingColumns=True
        )
        with temporary_table(
            _merge_summaries(
                _compute_partial_summaries(events, half_life), half_life, batch_id
            )
        ) as changes:
            table.upsert(changes, merge)

    messages = mention_source.new_comments(dedup_ttl).unionByName(
        prices, allowMissingColumns=True
    )
    return Stream(messages, sinks.staged_sink(table.spark, upsert_batch), progress_dir)


def _decay_factor(elapsed_seconds: Column, half_life: int) -> Column:
    return F.pow(0.5, elapsed_seconds / half_life)


def _latest_quote() -> Column:
    return F.max(struct("quote_time", "quote_offset", "quote")).alias("price")


def _compute_partial_summaries(events: DataFrame, half_life: int) -> DataFrame:
    """Aggregate per ticker and half-life period. Weights are relative to the period start to avoid overflow."""
    weight = _decay_factor(
        -pmod(clock.to_epoch_seconds("created_est"), half_life), half_life
    )
    summaries = events.groupBy(
        "ticker", clock.period_index("created_est", half_life)
    ).agg(
        _latest_quote(),
        count("created_est").alias("mentions"),
        F.max("created_est").alias("last_mention"),
        F.sum(weight).alias("heat"),
        (F.sum(weight * col("sentiment")) / F.sum(weight)).alias("sentiment"),
    )
    decay_to_last_mention = _decay_factor(
        pmod(clock.to_epoch_seconds("last_mention"), half_life), half_life
    )
    return summaries.withColumn("heat", col("heat") * decay_to_last_mention).select(
        "*", "price.*"
    )


def _merge_summaries(summaries: DataFrame, half_life: int, batch_id: str) -> DataFrame:
    latest_mention = F.max("last_mention").over(Window.partitionBy("ticker"))
    decayed_heat = col("heat") * _decay_factor(
        clock.seconds_between("last_mention", latest_mention), half_life
    )
    return (
        summaries.withColumn("heat", decayed_heat)
        .groupBy("ticker")
        .agg(
            _latest_quote(),
            F.sum("mentions").alias("mentions"),
            F.max("last_mention").alias("last_mention"),
            F.sum("heat").alias("heat"),
            (F.sum(col("heat") * col("sentiment")) / F.sum("heat")).alias("sentiment"),
        )
        .select("*", "price.*")
        .select(*BOARD_COLUMNS, "quote_offset", lit(batch_id).alias("last_delivery"))
    )
