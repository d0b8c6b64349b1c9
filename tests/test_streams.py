"""Tests for streaming behavior: output timing, late data, state eviction, failure recovery and shutdown."""

import dataclasses
import itertools
import json
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    append_rows,
    write_lookup_tables,
    local_time,
    make_comment_json,
    make_download_row,
    make_df,
    message,
    make_quote_json,
    make_comment_row,
)
from tickerpulse.functions import clock
from tickerpulse.operators import matching
from tickerpulse.operators.word_table import INLINE_LIMIT
from tickerpulse.plans import cleaning, feeds, trends
from tickerpulse.plans.inputs import Inputs
from tickerpulse.sources import layouts
from tickerpulse.sources.tables import Table
from tickerpulse.sources.topics import FolderTopic
from tickerpulse.streaming import backlog, monitors
from tickerpulse.streaming.board import BOARD_COLUMNS, board_stream
from tickerpulse.streaming.early_matches import early_match_stream
from tickerpulse.streaming.facts import fact_stream
from tickerpulse.streaming.market_day import Locations, MarketDayRunner
from tickerpulse.streaming.quote_feed import PollingConfig
from tickerpulse.streaming.runner import RunningStreams, Stream, run, run_for


class StreamHarness:
    """Comment and quote topics that a test populates incrementally, and a sink that collects the emitted rows."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.progress = str(folder / "progress")
        self.data = Inputs(spark, folder)
        self.topics = self.data.comment_topic.create(), self.data.quote_topic.create()
        self.emitted = []
        self._offsets = itertools.count()
        write_lookup_tables(folder)

    def comments(self, *times: str, body: str = "ZORQ good") -> None:
        self._publish(
            "comment_topic",
            [make_comment_json(time, local_time(time), body) for time in times],
        )

    def quotes(self, *times: str, ticker: str = "zorq") -> None:
        self._publish(
            "quote_topic",
            [make_quote_json(local_time(time), ticker, 50) for time in times],
        )

    def invalid_messages(self) -> None:
        """Publish synthetic malformed messages with event times far in the future."""
        self._publish(
            "comment_topic", [make_comment_json(None, "2033-01-01 00:00:00", "ZORQ")]
        )
        self._publish(
            "quote_topic",
            [
                '{"datetime":"9999-12-31 23:59:59-08:00"}',
                make_quote_json(local_time("23:00"), "k", "n/a"),
            ],
        )

    def sink(self, batch_df, _batch_id: str) -> None:
        self.emitted += batch_df.collect()

    def facts(self, sink=None) -> Stream:
        return fact_stream(
            *self.topics,
            self.data.stop_words,
            self.data.rules,
            sink or self.sink,
            self.progress,
        )

    def matches(self) -> list[tuple[str, str]]:
        return sorted((row.id, str(row.datetime.time())) for row in self.emitted)

    def _publish(self, topic: str, values: list[str]) -> None:
        append_rows(
            self.folder,
            topic,
            [message(next(self._offsets), value) for value in values],
        )


@pytest.fixture
def scene(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def fail_after_delivery(stream: Stream, batch_number: int) -> Stream:
    """Return a copy of the stream that fails after writing the given micro-batch, before the checkpoint commit."""

    def failing_sink(batch_df, batch_id: str) -> None:
        stream.sink(batch_df, batch_id)
        if int(batch_id.rpartition("_")[2]) == batch_number:
            raise OSError("lost")

    return dataclasses.replace(stream, sink=failing_sink)


def test_fact_stream_waits_for_nearest_quote_and_drops_late_rows(spark, scene):
    scene.comments("10:00:30", "13:00:20", "15:00:00")
    scene.quotes("10:00:00", "12:59:50", "15:00:00")
    run(scene.facts())
    assert scene.matches() == [("10:00:30", "10:00:00")]
    assert scene.facts().settler.waiting().count() == 3

    scene.comments("13:00:00", "13:00:01", "13:00:20")
    scene.quotes("13:00:00", "13:00:10")
    (report,) = run(scene.facts(), complete_through=local_time("15:00:00"))
    assert report.late_rows == 2
    assert scene.matches()[1:] == [
        ("13:00:01", "12:59:50"),
        ("13:00:20", "13:00:10"),
        ("15:00:00", "15:00:00"),
    ]
    assert scene.facts().settler.waiting().isEmpty()

    scene.comments("15:00:01")
    run(scene.facts(), complete_through=local_time("16:00:00"))
    assert scene.matches()[4:] == [("15:00:01", "15:00:00")]


@pytest.mark.parametrize(
    "saved",
    [False, True],
    ids=["before the tail is saved", "before the offsets are saved"],
)
def test_crash_after_write_does_not_duplicate_or_lose_facts(spark, scene, saved):
    def write_and_fail(batch_df, batch_id: str) -> None:
        table.append(batch_df, batch_id)
        raise OSError("lost")

    table = Table(spark, scene.folder / "facts", layouts.FACT_LOG).create()
    scene.comments("10:00:00", "10:00:30", "11:00:00")
    scene.quotes("10:00:00", "11:00:00")
    run(scene.facts(table.append), complete_through=local_time("10:00:10"))
    scene.comments("14:00:00")
    scene.quotes("14:00:00")
    with pytest.raises(StreamingQueryException, match="lost"):
        run(
            fail_after_delivery(scene.facts(table.append), 1)
            if saved
            else scene.facts(write_and_fail)
        )
    assert table.read().count() == 3
    run(scene.facts(table.append))
    assert_rows_equal(
        table.read().select("id"), [("10:00:00",), ("10:00:30",), ("11:00:00",)]
    )


def test_multi_day_backlog_retains_only_pending_state(spark, scene):
    times = [
        f"2023-10-0{day} {hour}:00:00" for day in (2, 3, 4) for hour in range(10, 16)
    ]
    scene.comments(*times)
    scene.quotes(*times)
    run(scene.facts())
    assert len(scene.emitted) == 16
    # Two comments and two quotes are pending, and one quote is carried forward.
    assert spark.read.parquet(f"{scene.progress}/open/*").count() == 5


@pytest.mark.parametrize(
    "job, grown, expected",
    [
        (trends.stream_trending_hourly, "ticker_symbols", {"mentions": [1, 2]}),
        (trends.stream_period_totals, "ticker_symbols", {"mentions": [3, 3, 3]}),
        (
            feeds.symbol_mention_monitor,
            "ticker_symbols",
            {"id": ["10:10:00", "10:20:00", "11:05:00"]},
        ),
    ],
)
def test_stream_resumes_after_lookup_table_exceeds_inline_limit(
    spark, scene, job, grown, expected
):
    scene.comments("10:10:00", body="the ZORQ")
    scene.quotes("10:10:00", "10:20:00", "11:05:00")
    scene.quotes("10:20:00", ticker="the")
    job(spark, str(scene.folder), scene.progress)
    scene.comments("10:10:00", "10:20:00", "11:05:00", body="the ZORQ")
    null_padding = [None] * (len(scene.data.table(grown).columns) - 1)
    append_rows(
        scene.folder,
        grown,
        [(f"unused{i}", *null_padding) for i in range(INLINE_LIMIT)],
    )
    rows = job(spark, str(scene.folder), scene.progress).collect()
    assert {name: sorted(row[name] for row in rows) for name in expected} == expected


def test_monitor_keeps_no_state_for_comments_without_symbols(spark, scene):
    scene.comments("10:00:00")
    scene.comments("10:00:01", "10:00:02", body="good morning")
    mentions_df = feeds.symbol_mention_monitor(
        spark, str(scene.folder), scene.progress, make_scorer=lambda: len
    )
    assert_rows_equal(mentions_df.select("id", "sentiment"), [("10:00:00", 9.0)])
    for operator_id in (0, 1):
        state_reader = spark.read.format("statestore").option("operatorId", operator_id)
        assert state_reader.load(f"{scene.progress}/progress/checkpoint").count() == 1


def test_publisher_and_audit_do_not_split_lines_on_bare_carriage_return(spark, scene):
    append_rows(
        scene.folder,
        "quote_files",
        [("a/20231002/1.csv", local_time("10:00"), "header\r\nnow,zo\rrq\r\n")],
    )
    assert_rows_equal(
        feeds.quote_file_publish(spark, str(scene.folder)),
        [(r'{"datetime":"now","ticker":"zo\rrq"}',)],
    )
    assert cleaning.quote_file_audit(spark, str(scene.folder)).first().data_lines == 1


@pytest.mark.parametrize("job", [feeds.quote_file_publish, feeds.quote_feed_run])
def test_feeds_run_in_session_reused_by_second_builder(spark, data_dirs, job):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        reused_session = (
            type(spark)
            .builder.config("spark.checkpoint.dir", f"{checkpoint_dir}/second")
            .getOrCreate()
        )
        assert job(reused_session, str(data_dirs["empty"])).isEmpty()
    finally:
        type(spark).builder.config("spark.checkpoint.dir", checkpoint_dir).getOrCreate()


def test_board_does_not_double_count_replayed_batch(spark, data_dirs, tmp_path):
    inputs = Inputs(spark, data_dirs["odd"])
    table = Table(spark, tmp_path / "board", layouts.TICKER_BOARD).create()
    stream = board_stream(inputs.talk(), inputs.quote_topic, table, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="lost"):
        run(fail_after_delivery(stream, 0))
    run(stream)
    assert_matches_sql(
        table.read().select(*BOARD_COLUMNS), "stream_ticker_board", data_dirs["odd"]
    )


def test_early_matches_are_emitted_immediately_without_duplicates(scene):
    def run_early_matches() -> None:
        run(
            early_match_stream(
                *scene.topics, scene.data.stop_words, scene.sink, scene.progress
            )
        )

    scene.comments("10:04:59", body="ZORQ NEWCO")
    scene.comments("10:05:30", "23:00:00")
    scene.quotes("10:04:30")
    scene.invalid_messages()
    run_early_matches()
    assert scene.matches() == [("10:04:59", "10:04:30"), ("10:05:30", "10:04:30")]

    scene.emitted.clear()
    scene.comments("10:05:30")
    scene.quotes("10:04:50")
    scene.quotes("10:04:10", ticker="newco")
    run_early_matches()
    assert scene.matches() == [("10:04:59", "10:04:10")]


def test_early_matches_evict_state_behind_watermark(scene):
    scene.comments("10:00:30", "10:59:00", "14:00:00", body="ZORQ")
    scene.quotes("10:00:00", "14:00:00")
    stream = early_match_stream(
        *scene.topics, scene.data.stop_words, scene.sink, scene.progress, lanes=1
    )
    query = stream.start(follow=False)
    query.awaitTermination()
    assert len(scene.emitted) == 2
    # Only the latest comment and quote remain in state: once in each deduplication operator,
    # and in the joins, where the quote covers two minute buckets.
    assert sorted(op.numRowsTotal for op in query.lastProgress.stateOperators) == [
        1
    ] * 7 + [2, 3]


def test_backlog_matching_bypasses_state_store(scene):
    def run_and_count_state_updates(checkpoint_dir: str) -> int:
        query = early_match_stream(
            *scene.topics, scene.data.stop_words, scene.sink, checkpoint_dir
        ).start(follow=False)
        query.awaitTermination()
        return sum(
            op.numRowsUpdated
            for batch in query.recentProgress
            for op in batch.stateOperators
        )

    # The backlog cutoff is 12:00:00, and one quote matches comments on both sides of it.
    scene.comments("11:59:59", "12:00:00", "12:00:01", "14:00:00")
    scene.quotes("11:59:00", "14:00:00")
    baseline_updates = run_and_count_state_updates(f"{scene.progress}/short")
    recent_matches = [
        ("11:59:59", "11:59:00"),
        ("12:00:00", "11:59:00"),
        ("14:00:00", "14:00:00"),
    ]
    assert scene.matches() == recent_matches

    scene.emitted.clear()
    backlog_times = [f"2023-09-{day} 10:00:00" for day in range(10, 30)]
    scene.comments(*backlog_times, *backlog_times)
    scene.quotes(*backlog_times, *backlog_times)
    assert run_and_count_state_updates(f"{scene.progress}/long") == baseline_updates
    assert scene.matches() == recent_matches + [
        (time, "10:00:00") for time in backlog_times
    ]


def test_failed_backlog_is_replayed_without_duplicates(spark, scene):
    def build_stream() -> Stream:
        return early_match_stream(
            *scene.topics, scene.data.stop_words, table.append, scene.progress
        )

    table = Table(spark, scene.folder / "matches", layouts.EARLY_MATCHES).create()
    scene.comments("10:00:00", "13:30:00", "14:00:00")
    scene.quotes("10:00:00", "14:00:00")
    with pytest.raises(StreamingQueryException, match="lost"):
        run(fail_after_delivery(build_stream(), 0))
    for _ in range(2):
        scene.comments("10:00:00", "18:00:00")
        scene.quotes("10:00:00", "13:30:00", "18:00:00")
        (report,) = run(build_stream())
        assert_rows_equal(
            table.read().select("id"),
            [("10:00:00",), ("13:30:00",), ("14:00:00",), ("18:00:00",)],
        )
    assert report.late_rows > 0


def test_backlog_split_across_batches_loses_no_matches(spark, scene):
    scene.comments("10:00:00", "11:00:00", "15:00:00")
    scene.quotes("10:00:00")
    scene.quotes("11:00:00", "15:00:00")
    rate_limited_topic = FolderTopic(
        spark, scene.data.path("quote_topic"), files_per_delivery=1
    )
    run(
        early_match_stream(
            scene.topics[0],
            rate_limited_topic,
            scene.data.stop_words,
            scene.sink,
            scene.progress,
        )
    )
    assert scene.matches() == [
        (time, time) for time in ("10:00:00", "11:00:00", "15:00:00")
    ]


def test_pruning_keeps_only_messages_that_may_follow_backlog_cutoff(spark):
    recent_json = make_comment_json("a", local_time("12:00"), "ZORQ since 2020-01-01")
    retained_payloads = [
        recent_json,
        recent_json.replace("2023", r"202\u0033"),
        recent_json.replace("2023-", r"2023\u002D"),
        make_quote_json(
            local_time("12:00"), "zorq", 50, datetime="2023-10-01 22:00:00-18:00"
        ),
    ]
    pruned_payloads = [
        make_comment_json("b", local_time("2023-09-29 12:00"), "ZORQ"),
        make_quote_json(local_time("2023-09-29 12:00"), "zorq", 50),
        None,
    ]
    messages_df = make_df(
        spark,
        "comment_topic",
        itertools.starmap(message, enumerate(retained_payloads + pruned_payloads)),
    )
    assert_rows_equal(
        backlog.prune_messages_before(
            messages_df, clock.datetime_to_epoch_seconds(local_time("12:00"))
        ),
        messages_df.filter("msg_offset < 4"),
    )


def test_comments_outside_quoted_periods_are_filtered_before_matching(spark):
    times = [
        (local_time(time),)
        for time in (
            "03:00:00",
            "09:29:59",
            "09:30:00",
            "15:59:30",
            "16:00:00",
            "16:15:00",
        )
    ]
    bars_df = make_df(
        spark,
        "datetime timestamp_ntz",
        [(local_time("09:30"),), (local_time("09:30"),), (local_time("15:59"),)],
    )
    assert_rows_equal(
        matching.filter_to_quoted_periods(
            make_df(spark, "created_est timestamp_ntz", times), bars_df
        ),
        times[2:5],
    )


def test_early_matches_default_to_rocksdb_state_store(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    harness = StreamHarness(session, tmp_path)
    original_conf = session.conf.getAll
    harness.comments("10:00:00")
    harness.quotes("10:00:00")
    query = early_match_stream(
        *harness.topics, harness.data.stop_words, harness.sink, harness.progress
    ).start(follow=False)
    assert session.conf.getAll == original_conf
    query.awaitTermination()
    assert harness.matches() == [("10:00:00", "10:00:00")]
    assert all(
        "rocksdbSstFileSize" in op.customMetrics
        for op in query.lastProgress.stateOperators
    )


def test_late_comment_merges_bursts_at_exact_session_gap(spark, scene):
    scene.comments("10:00:00", "10:05:00", "10:15:00", "10:20:00", "10:25:01")
    work_dir = str(scene.folder / "work")
    assert trends.stream_ticker_bursts(
        spark, str(scene.folder), work_dir, input_ended=False
    ).isEmpty()
    scene.comments("10:10:00")
    bursts_df = trends.stream_ticker_bursts(spark, str(scene.folder), work_dir)
    assert_rows_equal(
        bursts_df.drop("mean_sentiment"),
        [("zorq", local_time("10:00"), local_time("10:20"), 5, 1)],
    )


def test_monitor_applies_watermark_and_reads_symbols_from_csv(scene):
    symbols_path = scene.folder / "symbols.csv"
    symbols_path.write_text('symbol,name\nZORQ,"Zorq, Inc."\n')
    lookups = scene.data.stop_words, scene.data.rules
    for times in (
        ["10:00:00", "12:00:00"],
        ["10:00:00", "10:30:00", "11:30:00", "12:00:00"],
    ):
        scene.comments(*times)
        run(
            monitors.mention_monitor(
                scene.topics[0],
                str(symbols_path),
                *lookups,
                scene.sink,
                scene.progress,
                3600,
            )
        )
    assert sorted(row.id for row in scene.emitted) == [
        "10:00:00",
        "11:30:00",
        "12:00:00",
    ]
    assert {(row.symbol, row["name"], row.sector) for row in scene.emitted} == {
        ("zorq", "Zorq, Inc.", None)
    }


def test_timed_run_processes_new_input_then_stops(spark, scene):
    scene.quotes("10:00:00")
    threading.Timer(1, scene.quotes, ["10:01:00"]).start()
    run_for(4, monitors.quote_monitor(scene.topics[1], scene.sink, scene.progress))
    assert {row.minute for row in scene.emitted} == {"0", "1"}
    assert not spark.streams.active


def test_live_run_polls_until_market_close(spark, scene, monkeypatch):
    def simulate_poll(*bar_times: str) -> None:
        append_rows(
            scene.folder,
            "quote_downloads",
            [
                make_download_row(
                    local_time(bar_times[-1]), local_time(bar_time), 50.0, None, None
                )
                for bar_time in bar_times
            ],
        )
        append_rows(
            scene.folder,
            "forum_comments",
            [
                make_comment_row(
                    len(bar_times), bar_times[-1], local_time(bar_times[-1]), "ZORQ"
                )
            ],
        )

    def patched_wait(streams: RunningStreams, seconds: float = float("inf")) -> None:
        if seconds == polling_config.every:
            simulate_poll("10:00", "15:59")
            simulate_poll("10:00", "15:59", "16:05")
        original_wait(streams, seconds)

    polling_config = PollingConfig(every=0.5)
    original_wait = RunningStreams.wait
    monkeypatch.setattr(RunningStreams, "wait", patched_wait)
    simulate_poll("10:00")
    input_paths = {
        "downloads": scene.data.path("quote_downloads"),
        "api_comments": scene.data.path("forum_comments"),
    }
    runner = MarketDayRunner(
        spark,
        Locations.below(scene.progress, **input_paths),
        scene.data.stop_words,
        scene.data.rules,
    )
    facts_df = runner.run([local_time("10:00").date()], polling_config)
    assert_rows_equal(facts_df.select("id", "hour"), [("10:00", 10), ("15:59", 15)])
    assert not spark.streams.active
