"""Unit tests for the time, parsing and text cleaning column functions."""

import pytest
from pyspark.sql import functions as F

from tests.made_up import local_time, make_df
from tickerpulse.functions import clock, parsing, text


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, input_type: str, expected: dict) -> None:
        rows = (
            make_df(spark, f"value {input_type}", zip(expected))
            .select(column_fn(F.col("value")))
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in rows))) == expected

    return assert_outputs


def test_epoch_conversion_handles_daylight_saving(check):
    expected = {
        1674052200.9: local_time("2023-01-18 09:30:00"),
        1699162200.0: local_time("2023-11-05 01:30:00"),
        1699165800.0: local_time("2023-11-05 01:30:00"),
        -0.5: local_time("1969-12-31 18:59:59"),
        None: None,
    }
    check(clock.epoch_to_clock, "double", expected)


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(check):
    gap_time = local_time("2023-10-01 02:30:15")
    check(clock.clock_text, "timestamp_ntz", {gap_time: "2023-10-01 02:30:15"})
    check(
        lambda col: clock.period_start(col, "hour"),
        "timestamp_ntz",
        {gap_time: local_time("2023-10-01 02:00")},
    )
    check(clock.second_of_day, "timestamp_ntz", {gap_time: 9015})


@pytest.mark.parametrize(
    "unit, start",
    [
        ("5min", "2023-11-05 23:55"),
        ("day", "2023-11-05"),
        ("week", "2023-10-30"),
        ("month", "2023-11-01"),
    ],
)
def test_period_start_truncates_to_unit(check, unit, start):
    check(
        lambda col: clock.period_start(col, unit),
        "timestamp_ntz",
        {local_time("2023-11-05 23:59:59"): local_time(start)},
    )


def test_period_start_rejects_unknown_unit():
    with pytest.raises(ValueError, match="fortnight"):
        clock.period_start("time", "fortnight")


def test_closing_minutes_and_trading_hours(check):
    closing_cases = {
        "15:58:59": False,
        "15:59:00": True,
        "16:00:59": True,
        "16:01:00": False,
    }
    trading_cases = {
        "09:29:59": False,
        "09:30:00": True,
        "16:00:00": True,
        "16:00:01": False,
        "2023-10-07 12:00": False,
    }
    check(
        clock.is_closing_minute,
        "timestamp_ntz",
        {local_time(time): value for time, value in closing_cases.items()},
    )
    check(
        clock.is_trading_time,
        "timestamp_ntz",
        {local_time(time): value for time, value in trading_cases.items()},
    )


def test_parse_market_time_accepts_offsets_and_rejects_invalid_input(check):
    valid_inputs = [
        "2023-01-18 09:30:00",
        "2023-01-18 09:30:00-05:00",
        "2023-01-18 14:30:00+00:00",
    ]
    invalid_inputs = [
        None,
        "x",
        "2023",
        "2023-01-18",
        " 2023-01-18 09:30:00",
        "2023-02-30 09:30:00",
        "2023-01-18 09:30:00Z",
    ]
    check(
        parsing.parse_market_time,
        "string",
        dict.fromkeys(valid_inputs, local_time(valid_inputs[0]))
        | dict.fromkeys(invalid_inputs),
    )


def test_numbers_are_parsed_strictly(check):
    invalid_integers = dict.fromkeys([None, "", " 5", "5.0", "5\n", "2147483648", "٥"])
    invalid_prices = dict.fromkeys(
        [None, "", ".", "nan", "inf", "1e999", "1,204.5", "1.5d", "0x1p3"]
    )
    check(
        parsing.parse_int,
        "string",
        {"+5": 5, "007": 7, "-2147483648": -(2**31)} | invalid_integers,
    )
    check(
        parsing.parse_price,
        "string",
        {"44.33": 44.33, "-1": -1.0, "+.5E1": 5.0, "7.": 7.0} | invalid_prices,
    )


def test_clean_removes_handles_then_urls_then_special_characters(check):
    expected = {
        "@bob Buy $GME http://x.y/z now!!": " Buy GME now ",
        "a@b c": "a c",
        "seehttps://x then": "see then",
        "@ http HTTP://x": " http HTTP x",
        "ht@x\ttp://y": "ht tp y",
        "@bob\u00a0still gone": " gone",
        "été É_x don't": " t _x don t",
        None: None,
    }
    check(text.clean, "string", expected)


def test_split_words_drops_non_ascii_characters_that_lowercase_to_ascii(check):
    check(
        text.split_words,
        "string",
        {"\u212a O\u0130L  Up": ["o", "l", "up"], "!!!": [], None: []},
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    df = make_df(
        spark,
        "a string, b string",
        [(None, "x"), ("", "x"), ("x", None), ("x", ""), (None, None)],
    )
    assert df.union(df).select(text.fingerprint("a", "b")).distinct().count() == 5
