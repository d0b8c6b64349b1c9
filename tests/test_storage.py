"""Tests for result tables, sinks, CSV sources and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.made_up import (
    append_rows,
    write_lookup_tables,
    local_time,
    make_df,
    make_comment_row,
)
from tickerpulse import workspace
from tickerpulse.operators import mention_table
from tickerpulse.plans import cleaning
from tickerpulse.plans.inputs import Inputs
from tickerpulse.schemas import FACT_SCHEMA
from tickerpulse.sources import layouts, sinks
from tickerpulse.sources.quote_csv import QuoteFolder
from tickerpulse.sources.symbol_csv import read_symbols
from tickerpulse.sources.tables import TableLayout, Table
from tickerpulse.sources.topics import FolderTopic
from tickerpulse.streaming.facts import hourly_upsert_sink
from tickerpulse.streaming.publishers import quote_publisher

SCHEMA = "part string, number int"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        tmp_path / "it's a table",
        TableLayout("numbers", SCHEMA, partition_by=("part",)),
    ).create()


def test_append_is_idempotent_per_batch_id(spark, tmp_path, rows):
    log_table = Table(spark, tmp_path, TableLayout("log", SCHEMA)).create()
    for batch_id in ("first", "second", "second"):
        log_table.append(rows((batch_id, 1), (None, None)), batch_id)
    assert_rows_equal(
        log_table.read(), [("first", 1), ("second", 1), (None, None), (None, None)]
    )


def test_create_recovers_existing_rows_and_drop_clears_them(spark, table, rows):
    table.replace_partitions(rows(("007", 1), ("a/b", 2)))
    spark.sql(f"DROP TABLE {table.name}")
    assert_rows_equal(table.create().create().read(), [("007", 1), ("a/b", 2)])
    assert table.drop().drop().create().read().isEmpty()


def test_rewrite_affects_only_target_partitions_and_can_empty_them(table, rows):
    table.replace_partitions(rows(("a", 1), ("a", 2), ("it's", 1), ("c", 1)))
    table.rewrite(
        [("a",), ("it's",)], lambda existing_df: existing_df.filter("number > 1")
    )
    assert_rows_equal(table.read(), [("a", 2), ("c", 1)])


@pytest.mark.parametrize(
    "go_on", [Table.create, lambda table: table.rewrite([("b",)], lambda df: df)]
)
def test_interrupted_rewrite_is_recovered_exactly_once(table, rows, monkeypatch, go_on):
    def fail(*_args):
        raise OSError("lost")

    table.replace_partitions(rows(("a", 1), ("b", 1)))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(table, "replace_partitions", fail)
        table.upsert(
            rows(("a", 2)), lambda existing_df, new_df: existing_df.union(new_df)
        )
    go_on(table)
    assert_rows_equal(table.read(), [("a", 1), ("a", 2), ("b", 1)])
    table.replace_partitions(rows(("a", 3)))
    assert_rows_equal(table.create().read(), [("a", 3), ("b", 1)])


def test_upsert_does_not_rewrite_other_month_partitions(spark, tmp_path):
    def make_fact_df(time: str):
        quote = local_time(time), "zorq", 1.0, *local_time(time).timetuple()[:6]
        return make_df(
            spark,
            FACT_SCHEMA,
            [("a", None, local_time(time), *[None] * 4, *quote, 0.0)],
        )

    table = Table(spark, tmp_path, layouts.HOURLY_FACTS).create()
    hourly_upsert_sink(table)(
        make_fact_df("2023-09-29 10:00").union(make_fact_df("10:00")), "first"
    )
    september_files = [path for path in table.read().inputFiles() if "month=9" in path]
    hourly_upsert_sink(table)(make_fact_df("10:30"), "second")
    assert len(september_files) == 1 and september_files[0] in table.read().inputFiles()
    assert_rows_equal(table.read().select("month", "minute"), [(9, 0), (10, 30)])


def test_fan_out_sink_writes_to_all_sinks(spark, tmp_path, rows, capsys):
    sink = sinks.fan_out_sink(
        spark,
        sinks.console_sink(spark),
        sinks.connector_sink("json", path=str(tmp_path)),
    )
    sink(rows(("shown", 1)), "first")
    sink(rows(), "second")
    stdout = capsys.readouterr().out
    assert "shown" in stdout and "second" not in stdout
    assert_rows_equal(spark.read.schema(SCHEMA).json(str(tmp_path)), [("shown", 1)])


def test_publishing_small_quote_files_uses_few_tasks_and_no_listing_job(
    spark, tmp_path
):
    num_files = 80 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    archive_rows = [
        (f"desk{i % 40}/20231002/{i}.csv", local_time("10:00"), f"header\n{i}")
        for i in range(num_files)
    ]
    quote_folder = QuoteFolder(spark, str(tmp_path / "files"))
    quote_folder.restore(make_df(spark, "quote_files", archive_rows))
    topic = FolderTopic(spark, str(tmp_path / "topic")).create()
    query = quote_publisher(quote_folder, topic, str(tmp_path / "progress")).start(
        follow=False
    )
    query.awaitTermination()
    assert topic.read().select("value").distinct().count() == num_files
    (job_id,) = tracker.getJobIdsForGroup(query.runId)
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= num_files / 40


def test_merging_edits_is_idempotent(spark, tmp_path):
    write_lookup_tables(tmp_path)
    day = local_time("2023-10-02 10:00")
    next_day = local_time("2023-10-03 10:00")
    versions = [
        ("a", day, "ZORQ VUXL"),
        ("b", day, "ZORQ"),
        ("a", next_day, "QUMB"),
        ("b", day, None),
    ]
    append_rows(
        tmp_path,
        "forum_comments",
        [make_comment_row(seq, *version) for seq, version in enumerate(versions)],
    )
    deliveries_df = Inputs(spark, tmp_path).deliveries(tickers=True, scored=True)
    table = Table(spark, tmp_path / "mentions", layouts.MENTIONS).create()
    for predicate in ("seq < 2", "seq >= 2", "seq >= 2"):
        mention_table.merge_deliveries(table, deliveries_df.filter(predicate))
    assert_rows_equal(
        table.read().select("id", "ticker", "created_est"), [("a", "qumb", next_day)]
    )


@pytest.mark.parametrize(
    "job, topic",
    [
        (cleaning.comments_typed, "comment_topic"),
        (cleaning.quotes_typed, "quote_topic"),
    ],
)
def test_invalid_messages_are_quarantined_with_raw_value(
    spark, data_dirs, tmp_path, job, topic
):
    invalid_df = job(spark, str(data_dirs["odd"]), str(tmp_path)).filter(
        "status != 'ok'"
    )
    expected_df = invalid_df.join(
        Inputs(spark, data_dirs["odd"]).table(topic), "msg_offset"
    )
    assert_rows_equal(
        spark.read.parquet(*map(str, tmp_path.iterdir())),
        expected_df.select("msg_offset", "value", "status"),
    )


def test_every_archived_quote_is_aggregated_or_quarantined(spark, data_dirs, tmp_path):
    aggregated_count = (
        cleaning.quote_bars(spark, str(data_dirs["odd"]), str(tmp_path))
        .agg(F.sum("deliveries"))
        .first()[0]
    )
    quarantined_count = spark.read.parquet(*map(str, tmp_path.iterdir())).count()
    assert quarantined_count > 0
    assert (
        aggregated_count + quarantined_count
        == Inputs(spark, data_dirs["odd"]).table("quote_rows").count()
    )


def test_read_symbols_requires_symbol_column(spark, tmp_path):
    (tmp_path / "symbols.csv").write_text("ticker,name\nZORQ,Zorq\n")
    with pytest.raises(ValueError, match="column 'symbol'"):
        read_symbols(spark, str(tmp_path / "symbols.csv"))


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with workspace.temporary_table(spark.range(3)) as temp_df:
        data_file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert data_file.exists() and data_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not data_file.exists()


def test_rolling_materializer_keeps_only_latest_table(spark):
    materialize = workspace.make_rolling_materializer()
    first_df = materialize(spark.range(3))
    data_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert (
        materialize(first_df.filter("id > 0")).count() == 2 and not data_file.exists()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
