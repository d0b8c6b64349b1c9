"""Test mention-to-quote joins against a brute-force search over all quotes."""

import datetime as dt
import random

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import local_time, make_df
from tickerpulse.operators import matching

ROWS_SCHEMA = "ticker string, created_est timestamp_ntz"
BARS_SCHEMA = "ticker string, datetime timestamp_ntz, quote double"


def test_lookback_bounds_are_inclusive(spark):
    mentions_df = make_df(spark, ROWS_SCHEMA, [("zorq", local_time("09:30:30"))])
    bars_df = make_df(
        spark,
        BARS_SCHEMA,
        [
            ("zorq", local_time(time), 1.0)
            for time in ("09:29:29", "09:29:30", "09:30:30", "09:30:31")
        ],
    )
    assert_rows_equal(
        matching.join_recent_quotes(mentions_df, bars_df).select("datetime"),
        [(local_time("09:29:30"),), (local_time("09:30:30"),)],
    )
    assert_rows_equal(
        matching.join_current_quote(mentions_df, bars_df).select("datetime"),
        [(local_time("09:30:30"),)],
    )


@pytest.fixture(scope="module")
def scattered():
    """Generate random mentions and bars over five hours around the Unix epoch, where epoch seconds change sign."""
    rng = random.Random(1)

    def generate_timestamps(count: int) -> list[dt.datetime]:
        return [
            local_time("1969-12-31 22:00")
            + dt.timedelta(seconds=10 * rng.randrange(1800))
            for _ in range(count)
        ]

    mentions = [
        (ticker, timestamp)
        for ticker in ("busy", "thin", "unquoted", None)
        for timestamp in generate_timestamps(200)
    ]
    quote_times = {
        "busy": set(generate_timestamps(500)),
        "thin": set(generate_timestamps(3)),
    }
    bars = [
        (ticker, timestamp, rng.random())
        for ticker in quote_times
        for timestamp in sorted(quote_times[ticker])
    ]
    return mentions + mentions[:1] * 400, bars


def get_bars_in_lookback(
    mention: tuple, bars: list[tuple], look_back: float
) -> list[tuple]:
    return [
        bar[1:]
        for bar in bars
        if bar[0] == mention[0]
        and 0 <= (mention[1] - bar[1]).total_seconds() <= look_back
    ]


@pytest.mark.parametrize("look_back", [0, 60, 5000])
def test_lookback_joins_match_brute_force(spark, scattered, look_back):
    mentions, bars = scattered
    input_dfs = make_df(spark, ROWS_SCHEMA, mentions), make_df(spark, BARS_SCHEMA, bars)
    expected_all = [
        (*mention, *bar)
        for mention in mentions
        for bar in get_bars_in_lookback(mention, bars, look_back)
    ]
    expected_latest = [
        (
            *mention,
            *max(get_bars_in_lookback(mention, bars, look_back), default=(None, None)),
        )
        for mention in mentions
    ]
    assert_rows_equal(
        matching.join_recent_quotes(*input_dfs, look_back=look_back), expected_all
    )
    assert_rows_equal(
        matching.join_current_quote(*input_dfs, how="left", look_back=look_back),
        expected_latest,
    )


def test_last_known_quote_join_has_unbounded_lookback(spark, scattered):
    mentions, bars = scattered
    expected = [
        (
            *mention,
            *max(
                get_bars_in_lookback(mention, bars, float("inf")), default=(None, None)
            ),
        )
        for mention in mentions
    ]
    assert_rows_equal(
        matching.join_last_known_quote(
            make_df(spark, ROWS_SCHEMA, mentions), make_df(spark, BARS_SCHEMA, bars)
        ),
        expected,
    )
