"""Result tables that include provisional rows for a stream's latest hours, rolled back and recomputed on each run."""

from pyspark.sql import DataFrame

from tickerpulse.functions.clock import to_epoch_seconds
from tickerpulse.operators import facts
from tickerpulse.schemas import HOURLY_KEY
from tickerpulse.sources import layouts
from tickerpulse.sources.tables import Table
from tickerpulse.streaming.facts import hourly_upsert_sink
from tickerpulse.streaming.runner import StreamReport, Stream, run
from tickerpulse.workspace import temporary_table

PROVISIONAL_DELIVERY = "open"


def run_into_log(
    stream: Stream, log_table: Table, include_provisional: bool = True
) -> StreamReport:
    """Run a watermarked stream that appends to `log_table`, writing non-final results as `PROVISIONAL_DELIVERY`."""
    log_table.withdraw(PROVISIONAL_DELIVERY)
    (report,) = run(stream)
    if include_provisional:
        stream.settler.preview(lambda df: log_table.append(df, PROVISIONAL_DELIVERY))
    return report


def run_into_hourly_table(
    stream: Stream, table: Table, include_provisional: bool = True
) -> StreamReport:
    """Run a stream of facts that upserts into the keyed `table`.

    A provisional fact may still move to another hour, so it is first written to an undo log next to the checkpoint,
    along with the row it overwrites. The next run restores that row.
    """
    undo_log = Table(
        table.spark, f"{stream.progress}/undo", layouts.OPEN_FACTS
    ).create()
    is_final = to_epoch_seconds("created_est") <= stream.settler.watermark
    table.upsert(
        undo_log.read(),
        lambda existing_df, undo_df: facts.latest_per_hour(
            existing_df.union(undo_df).filter(is_final)
        ),
    )
    undo_log.withdraw(PROVISIONAL_DELIVERY)
    (report,) = run(stream)

    def upsert_provisional_facts(provisional_df: DataFrame) -> None:
        with temporary_table(facts.latest_per_hour(provisional_df)) as updates_df:
            overwritten_df = table.read_partitions(
                table.partitions_of(updates_df)
            ).join(updates_df, list(HOURLY_KEY), "left_semi")
            undo_log.append(
                updates_df.unionByName(overwritten_df), PROVISIONAL_DELIVERY
            )
            hourly_upsert_sink(table)(updates_df, PROVISIONAL_DELIVERY)

    if include_provisional:
        stream.settler.preview(upsert_provisional_facts)
    return report
