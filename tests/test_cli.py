"""Test the CLI using the shared test SparkSession."""

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    append_rows,
    write_lookup_tables,
    local_time,
    make_download_row,
    make_comment_row,
)
from tickerpulse import cli
from tickerpulse.plans.catalog import JOBS
from tickerpulse.sources import layouts
from tickerpulse.sources.tables import Table


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that returns stdout. `~` expands to a directory containing one comment and one price bar."""
    write_lookup_tables(tmp_path)
    append_rows(
        tmp_path,
        "forum_comments",
        [make_comment_row(1, "first", local_time("10:00:30"), "ZORQ good")],
    )
    append_rows(
        tmp_path,
        "quote_downloads",
        [make_download_row(local_time("10:01"), local_time("10:00"), 50.5, None, None)],
    )

    def run_command(command_line: str) -> str:
        cli.main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_job_with_description(command):
    assert [
        line.split()[0] for line in command("list").splitlines() if line.endswith(".")
    ] == list(JOBS)


def test_run_writes_job_output(spark, data_dirs, tmp_path):
    cli.main(
        [
            "run",
            "quote_candles",
            "--data",
            str(data_dirs["odd"]),
            "--output",
            str(tmp_path / "candles"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "candles")), "quote_candles", data_dirs["odd"]
    )


def test_run_rejects_unsupported_job_option(command, capsys):
    with pytest.raises(SystemExit):
        command("run quote_candles --data ~ --no-input-ended")
    assert "does not take --input-ended" in capsys.readouterr().err


def test_streaming_commands_run_end_to_end(spark, tmp_path, command):
    (tmp_path / "symbols.csv").write_text("symbol,name\nZORQ,Zorq Chips\n")
    command(
        "publish-comments --api-comments ~/forum_comments.parquet --topic ~/c --work-dir ~/1 --start 2023-10-02"
    )
    command(
        "publish-quotes --downloads ~/quote_downloads.parquet --topic ~/q --work-dir ~/2"
    )
    assert "50.5" in command("watch-quotes --topic ~/q")
    assert "Zorq Chips" in command(
        "watch-mentions --topic ~/c --symbols ~/symbols.csv --words ~"
    )
    command(
        "match --comment-topic ~/c --quote-topic ~/q --words ~ --work-dir ~/3 "
        "--complete-through 2023-10-02T16:00 --format orc --option path=~/facts"
    )
    assert_rows_equal(
        spark.read.orc(str(tmp_path / "facts")).select("id", "ticker", "quote"),
        [("first", "zorq", 50.5)],
    )


def test_market_day_populates_keyed_table_and_drop_table_clears_it(
    spark, tmp_path, command
):
    command(
        "market-day --downloads ~/quote_downloads.parquet --api-comments ~/forum_comments.parquet "
        "--words ~ --work-dir ~/work --dates 2023-10-02"
    )
    assert_rows_equal(
        Table(spark, tmp_path / "work/table", layouts.HOURLY_FACTS).read().select("id"),
        [("first",)],
    )
    command("drop-table --folder ~/work/table")
    assert spark.table(command("create-table --folder ~/work/table").strip()).isEmpty()
