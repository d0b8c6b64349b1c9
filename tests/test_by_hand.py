"""Test reports on synthetic comments and quotes against hand-computed results, covering ties, nulls and boundaries."""

import datetime as dt

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import (
    append_rows,
    write_lookup_tables,
    local_time,
    make_comment_json,
    message,
    make_quote_json,
    make_quote_fields,
    make_comment_row,
)
from tickerpulse.plans import community, market, trends
from tickerpulse.sources.tables import Table

# Sentiment scores for the single words "good" and "bad": 1.9 / sqrt(1.9^2 + 15) and -2.5 / sqrt(2.5^2 + 15).
GOOD, BAD = 0.4404, -0.5423
MONDAY = dt.date(2023, 10, 2)
TUESDAY = dt.date(2023, 10, 3)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on `(time, body[, author])` comments and `(time, ticker, price)` quotes."""

    def run_job(job, comments=(), quotes=(), records=()):
        write_lookup_tables(tmp_path)
        comment_rows = [
            make_comment_row(seq, f"c{seq}", local_time(time), *rest)
            for seq, (time, *rest) in enumerate(comments)
        ]
        append_rows(tmp_path, "forum_comments", [*comment_rows, *records])
        quote_rows = [
            (seq, *make_quote_fields(local_time(time), *rest).values())
            for seq, (time, *rest) in enumerate(quotes)
        ]
        append_rows(tmp_path, "quote_rows", quote_rows)
        return job(spark, str(tmp_path))

    return run_job


def test_trending_deduplicates_comments_and_breaks_ties_by_ticker(report):
    comments = [
        ("2023-10-01 23:59:59", "ZORQ"),
        ("00:00:00", "ZORQ zorq VUXL good", None),
        ("00:59:59", "QUMB bad"),
    ]
    actual_df = report(
        trends.trending_tickers,
        comments,
        records=[make_comment_row(9, "c2", local_time("00:59:59"), "QUMB")],
    )
    assert_rows_equal(
        actual_df.filter("unit IN ('week', 'month')"),
        [
            ("week", local_time("2023-09-25"), 1, "zorq", 1, 1, 1.0, 0.0),
            ("week", local_time("00:00"), 1, "qumb", 1, 1, 1 / 3, 0.0),
            ("week", local_time("00:00"), 2, "vuxl", 1, 0, 1 / 3, GOOD),
            ("week", local_time("00:00"), 3, "zorq", 1, 0, 1 / 3, GOOD),
            ("month", local_time("2023-10-01"), 1, "zorq", 2, 1, 0.5, GOOD / 2),
            ("month", local_time("2023-10-01"), 2, "qumb", 1, 1, 0.25, 0.0),
            ("month", local_time("2023-10-01"), 3, "vuxl", 1, 0, 0.25, GOOD),
        ],
    )


def test_trending_by_authors_counts_each_author_once(report):
    comments = [("10:00", "VUXL", "bot")] * 5 + [("10:00", "ZORQ good")] * 3
    actual_df = report(
        trends.trending_by_authors,
        [*comments, ("11:00", "ZORQ bad", "bob"), ("11:00", "VUXL", None)],
    )
    assert_rows_equal(
        actual_df,
        [
            (MONDAY, 1, "zorq", 2, 4, 0.75, (GOOD + BAD) / 2),
            (MONDAY, 2, "vuxl", 1, 5, 1.0, 0.0),
        ],
    )


def test_hourly_series_fills_gaps_and_uses_24_hour_rolling_window(report):
    comments = [("10:00", "ZORQ good"), ("10:59:59", "ZORQ")]
    comments += [("2023-10-03 09:00", "ZORQ"), ("2023-10-03 10:00", "ZORQ bad")]
    series = (
        report(trends.ticker_hourly_series, comments)
        .orderBy("hour_start")
        .drop("ticker")
        .collect()
    )
    assert len(series) == 25
    assert_rows_equal(
        series[:2] + series[-2:],
        [
            (local_time("10:00"), 2, GOOD / 2, None, 2, GOOD / 2),
            (local_time("11:00"), 0, None, -2, 2, GOOD / 2),
            (local_time("2023-10-03 09:00"), 1, 0.0, 1, 3, GOOD / 3),
            (local_time("2023-10-03 10:00"), 1, BAD, 0, 2, BAD / 2),
        ],
    )


SPIKE_COMMENTS = (
    [("10:00", "ZORQ VUXL")] * 14
    + [("10:00", "VUXL")]
    + [("2023-10-09 10:30", "ZORQ VUXL")] * 8
)
SPIKE_COMMENTS += (
    [("2023-10-09 11:00", "QUMB")] * 5
    + [("2023-10-09 12:00", "QUMB")] * 4
    + [("2023-10-08 23:00", "MOON")] * 9
)


def test_spike_requires_five_mentions_four_times_baseline_and_one_week_of_history(
    report,
):
    expected = [
        ("zorq", local_time("2023-10-09 10:00"), 8, 2.0, 4.0, 1, 0.0),
        ("qumb", local_time("2023-10-09 11:00"), 5, 0.0, None, 1, 0.0),
    ]
    assert_rows_equal(report(trends.mention_spikes, SPIKE_COMMENTS), expected)


def test_spike_price_reaction_is_relative_to_market_return(report):
    bars = [
        ("12:00", "zorq", 100),
        ("12:59", "zorq", 110),
        ("12:00", "k", 50),
        ("12:30", "k", 49),
    ]
    bars += [("11:00", "zorq", 1), ("13:00", "zorq", 1), ("13:30", "zorq", 2)]
    actual_df = report(
        market.spike_price_reaction,
        SPIKE_COMMENTS,
        [(f"2023-10-09 {time}", *rest) for time, *rest in bars],
    )
    assert_rows_equal(
        actual_df,
        [("zorq", local_time("2023-10-09 10:00"), 2, 8, 0.0, 0.1, 0.1 - 0.04)],
    )


def test_sector_rollup_weights_by_score_and_counts_distinct_comments(report):
    scored_comments = [(None, "ZORQ QUMB good"), (-4, "QUMB"), (3, "QUMB bad")]
    records = [
        (*make_comment_row(n, str(n), local_time("10:00"), "")[:4], score, None, body)
        for n, (score, body) in enumerate(scored_comments)
    ]
    unknown_sector_metrics = (3, 3, (GOOD + BAD) / 3, (GOOD + 3 * BAD) / 5)
    assert_rows_equal(
        report(trends.sector_sentiment_rollup, records=records).drop("mention_date"),
        [
            ("ticker", "chips", "zorq", 1, 1, GOOD, GOOD),
            ("sector", "chips", None, 1, 1, GOOD, GOOD),
            ("ticker", "unknown", "qumb", *unknown_sector_metrics),
            ("sector", "unknown", None, *unknown_sector_metrics),
            (
                "market",
                None,
                None,
                4,
                3,
                (2 * GOOD + BAD) / 4,
                (2 * GOOD + 3 * BAD) / 6,
            ),
        ],
    )


def test_thread_summary_breaks_ties_by_lowest_ticker_and_comment_id(report):
    rows = [
        ("a", "10:00", None, None, "/comments/T1", "ZORQ good"),
        ("c", "11:00", "ann", -5, "/f/comments/T1/x/comments/y", "VUXL"),
        ("b", "12:00", "ann", -5, "/comments/T1/", None),
        ("d", "12:00", "ann", 9, "/comments//x", "ZORQ"),
        ("e", "12:00", "ann", 9, "/comments/t1/", ""),
    ]
    records = [
        (*make_comment_row(n, comment_id, local_time(time), "", author)[:4], *rest)
        for n, (comment_id, time, author, *rest) in enumerate(rows)
    ]
    expected = [
        ("T1", 3, 1, local_time("10:00"), local_time("12:00"), GOOD / 3, "vuxl", "b"),
        ("t1", 1, 1, local_time("12:00"), local_time("12:00"), 0.0, None, "e"),
    ]
    assert_rows_equal(report(community.thread_summary, records=records), expected)


def test_author_session_continues_across_gap_of_exactly_30_minutes(report):
    comments = [
        ("23:00", "ZORQ good"),
        ("23:30", "the zorq, GOOD"),
        ("2023-10-03 00:00:01", "VUXL"),
        ("23:00", "VUXL"),
    ]
    actual_df = report(
        community.author_profiles,
        [*comments, ("10:00", None, "bob"), ("10:00", "ZORQ", None)],
    )
    assert_rows_equal(
        actual_df,
        [
            ("ann", 4, 2, 2, 2, GOOD / 2, 4, 2, "vuxl"),
            ("bob", 1, 1, 1, 1, 0.0, 0, 0, None),
        ],
    )


def test_candles_use_event_time_not_arrival_order(report):
    bars = [("10:04:59", "zorq", 3), ("10:00", "zorq", 9), ("10:02", "zorq", 7)]
    bars += [("10:00", "zorq", 5), ("10:05", "zorq", 1)]
    actual_df = (
        report(market.quote_candles, quotes=bars)
        .filter("unit = '5min'")
        .drop("unit", "ticker")
    )
    assert_rows_equal(
        actual_df,
        [
            (local_time("10:00"), 5.0, 7.0, 3.0, 3.0, 3),
            (local_time("10:05"), 1.0, 1.0, 1.0, 1.0, 1),
        ],
    )


def test_gaps_are_forward_filled_only(report):
    minute_rows = (
        report(market.quote_gap_fill, quotes=[("09:31", "zorq", 5)])
        .orderBy("minute_start")
        .collect()
    )
    assert len(minute_rows) == 390
    expected = [
        (None, None, None, False),
        (5.0, local_time("09:31"), 0, False),
        (5.0, local_time("09:31"), 60, True),
    ]
    assert [row[2:] for row in minute_rows[:3]] == expected


BAR_BOUNDARY_COMMENTS = [
    ("09:59:59", "ZORQ"),
    ("10:00:30", "ZORQ VUXL"),
    ("10:01:00", "ZORQ"),
    ("10:01:01", "ZORQ"),
]
BAR_BOUNDARY_COMMENTS += [("16:00:01", "ZORQ")]


def test_asof_join_allows_stale_quotes_but_not_future_quotes(report):
    actual_df = report(
        market.mention_asof_quote, BAR_BOUNDARY_COMMENTS, [("10:00", "zorq", 5)]
    ).select("quote", "age_seconds")
    assert_rows_equal(
        actual_df,
        [(None, None), (None, None), (5.0, 30), (5.0, 60), (5.0, 61), (5.0, 21_601)],
    )


def test_match_coverage_assigns_first_applicable_reason_to_each_mention(report):
    actual_df = report(
        market.match_coverage, BAR_BOUNDARY_COMMENTS, [("10:00", "zorq", 5)]
    )
    assert_rows_equal(
        actual_df,
        [(MONDAY, "zorq", 5, 2, 1, 0, 2, 0.4), (MONDAY, "vuxl", 1, 0, 0, 1, 0, 0.0)],
    )


def test_longer_look_back_increases_match_count_and_quote_age(report):
    actual_df = report(
        market.look_back_coverage, BAR_BOUNDARY_COMMENTS, [("10:00", "zorq", 5)]
    )
    expected = [(30, 4, 1, 30.0), (60, 4, 2, 45.0), (120, 4, 3, 151 / 3)]
    assert_rows_equal(
        actual_df.filter("ticker = 'zorq' AND look_back <= 120").drop("ticker"),
        expected,
    )


def test_forward_return_requires_fresh_quote_at_horizon(report):
    bars = [
        ("09:59", "zorq", 100),
        ("10:04", "zorq", 110),
        ("10:28:59", "zorq", 1),
        ("11:00", "zorq", 90),
    ]
    actual_df = report(
        market.mention_forward_returns, [("10:00", "ZORQ"), ("10:00:01", "ZORQ")], bars
    )
    assert_rows_equal(
        actual_df.select("horizon_minutes", "forward_return"),
        [(5, 0.1), (30, None), (60, -0.1)],
    )


def test_forward_returns_use_latest_comment_version_even_after_hours(report):
    bars = [
        ("09:59:30", "zorq", 100),
        ("10:05", "zorq", 1),
        ("10:05", "zorq", 110),
        ("10:00", None, 1),
    ]
    comments = [
        ("10:00:30", "ZORQ VUXL", None),
        ("10:00", "ZORQ"),
        ("10:00", "ZORQ"),
        ("10:00", None),
        ("10:00", ""),
    ]
    redeliveries = [
        make_comment_row(7, "c0", local_time("10:00:30"), "ZORQ VUXL", None)
    ] * 2
    redeliveries += [
        make_comment_row(8, "c1", local_time("23:00"), "ZORQ"),
        (9, "c2", None, None, None, None, "ZORQ"),
    ]
    actual_df = report(market.mention_forward_returns, comments, bars, redeliveries)
    expected = [("c0", 5, 0.1), ("c0", 30, None), ("c0", 60, None)]
    assert_rows_equal(
        actual_df.select("id", "horizon_minutes", "forward_return"), expected
    )


def test_outages_include_late_starts_gaps_until_close_and_missing_days(report):
    bars = [
        ("09:30", "zorq", 50),
        ("09:39:59", "zorq", 50),
        ("09:49:59", "zorq", 55),
        ("15:55", "vuxl", 7),
    ]
    bars += [("16:00", "vuxl", 7), ("16:30", "vuxl", 7)]
    bars += [(f"2023-10-03 10:{minute}", "vuxl", 7) for minute in (10, 15, 20)]
    assert_rows_equal(
        report(
            market.quote_outages, [("12:00", "ZORQ bad"), ("09:49:59", "ZORQ")], bars
        ),
        [
            (
                "zorq",
                local_time("09:39:59"),
                local_time("09:49:59"),
                "halt",
                0.1,
                600,
                0,
                None,
            ),
            (
                "zorq",
                local_time("09:49:59"),
                local_time("16:00"),
                "until_close",
                None,
                22_201,
                1,
                BAD,
            ),
            (
                "zorq",
                local_time("2023-10-03 10:10"),
                local_time("2023-10-03 10:20"),
                "whole_day",
                None,
                600,
                0,
                None,
            ),
            (
                "vuxl",
                local_time("09:30"),
                local_time("15:55"),
                "late_start",
                None,
                23_100,
                0,
                None,
            ),
        ],
    )


def test_backtest_requires_three_overnight_mentions_to_trade(report):
    close_prices = {"zorq": 110, "vuxl": 80, "qumb": 140}
    times = ["16:00", "2023-10-03 09:30", "2023-10-03 16:00"]
    bars = [
        (time, ticker, price)
        for ticker in close_prices
        for time, price in zip(times, [100, 100, close_prices[ticker]])
    ]
    comments = [("20:00", "ZORQ good"), ("20:00", "VUXL bad")] * 3
    comments += [("20:00", "QUMB good"), ("16:00", "QUMB good")] * 2
    assert_rows_equal(
        report(market.overnight_sentiment_backtest, comments, bars),
        [(TUESDAY, 3, 1, 1, 0.15, 0.1)],
    )


@pytest.fixture
def topics(tmp_path) -> str:
    write_lookup_tables(tmp_path)
    comments = [("a", "10:00", "ZORQ VUXL")] * 2 + [
        ("b", "10:31", "ZORQ"),
        ("c", "10:31:01", "ZORQ"),
    ]
    quotes = [
        ("10:00", "zorq", 1),
        ("10:00", "zorq", 40),
        ("10:30", "zorq", 50),
        ("09:59:30", "vuxl", 8),
    ]
    comment_payloads = [
        make_comment_json(comment_id, local_time(time), body)
        for comment_id, time, body in comments
    ]
    append_rows(tmp_path, "comment_topic", map(message, range(4), comment_payloads))
    append_rows(
        tmp_path,
        "quote_topic",
        map(
            message,
            range(4),
            [make_quote_json(local_time(time), *rest) for time, *rest in quotes],
        ),
    )
    return str(tmp_path)
