"""Generate a small, complete set of input tables covering edge cases. All data, valid or corrupt, is synthetic."""

import datetime as dt
import json
import random
from collections.abc import Iterator
from pathlib import Path

from tests import made_up
from tests.made_up import (
    append_rows,
    local_time,
    make_comment_json,
    make_download_row,
    to_utc,
    message,
    make_quote_fields,
)
from tickerpulse.schemas import QUOTE_FIELDS

WORDS = [
    *made_up.LEXICON,
    *made_up.MODIFIERS,
    *made_up.STOP_WORDS,
    *"ZORQ $ZORQ zorq ZORQ VUXL $vuxl QUMB moon ZORQ.B 007 null $NEWCO $TOOLONG least wafer blarg 42 GOOD !!".split(),
]
EDGE_CASE_BODIES = [
    None,
    "",
    "!!!",
    "[deleted]",
    "@ZORQ http://zorq.example a@vuxl @ http HTTP://QUMB",
    "@someone\u00a0ZORQ\x0bVUXL\x0cgood\r\nhttp@x://moon",
    "\u212a ZORQ\u0130T \u017fuper good été 株価",
    'ZORQ said: 1.50, {"a": [1]} \\ \t \x00 good',
    "least good really barely never meh ZORQ nothing super great",
    "ZORQ rocket fuel leak good " * 370,
]
AUTHORS = ["robot"] * 8 + [
    None,
    "",
    "Ann",
    "ann",
    "\uffee",
    "😀",
    *[f"user{i}" for i in range(14)],
]
SCORES = [None, -(2**31), 2**31 - 1, -3, 0, 1, 1, 7]
PERMALINKS = [
    None,
    "",
    "/f/x/comments/",
    "/comments//comments/t1/",
    "/f/x/comments/T1",
    *["/f/x/comments/t1/a/"] * 4,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"id": "cut',
    "{} {}",
    "{},{}",
    "{'id': 'a'}",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "NaT",
    "2023-02-30 10:00:00",
    "2023-10-02 24:00:00",
    "2023-10-02 10:00:60",
    "2023-10-02T10:00:00",
    "2023-10-02 10:00:00\n",
    "2023-10-02 18:50:30+00:00",
    "2023-10-01 02:30:00",
    "2023-03-12 02:30:00",
    "1969-12-31 23:59:59",
]
EDGE_CASE_QUOTE_FIELDS = [
    *[{"datetime": text} for text in EDGE_CASE_TIMESTAMPS],
    *[{"ticker": text} for text in (None, "", " ", " ZORQ ", "a/b=c", "\tzorq")],
    *[
        {"quote": text}
        for text in (
            None,
            "nan",
            "inf",
            "1e999",
            "0.0",
            "-1.0",
            "1,204.5",
            "5d",
            " 5",
            "+.5e2",
            "51.",
        )
    ],
    *[{"hour": text} for text in (None, "x", "9.0", "2147483648", "+09", "-1")],
]


def write(data_dir: Path) -> None:
    rng = random.Random(7)
    made_up.write_lookup_tables(data_dir)
    records = list(_generate_comment_records(rng))
    append_rows(
        data_dir,
        "forum_comments",
        [(3 * i - 50, *row) for i, row in enumerate(records)],
    )
    labelled_ids = sorted({row[0] for row in records})[::2] + ["unknown"]
    labels = [
        (comment_id, rng.choice([-1, 0, 1, 1, None, 5]), rng.randrange(5))
        for comment_id in labelled_ids
    ]
    append_rows(data_dir, "comment_labels", labels)

    archived_quotes = [
        fields
        for day in (
            "2023-10-09",
            "2023-10-17",
            "2023-11-03",
            "2023-11-06",
            "2023-11-13",
        )
        for _, fields in _generate_quotes(rng, local_time(f"{day} 09:25"), 200)
    ]
    append_rows(
        data_dir,
        "quote_rows",
        [(seq, *fields.values()) for seq, fields in enumerate(archived_quotes)],
    )
    append_rows(data_dir, "quote_downloads", _downloads(rng))
    append_rows(data_dir, "quote_files", _files())

    quotes = [
        (time, json.dumps(fields))
        for time, fields in _generate_quotes(rng, local_time("12:00"), 245)
    ]
    append_rows(data_dir, "quote_topic", _build_topic_rows(rng, quotes))
    append_rows(
        data_dir,
        "comment_topic",
        _build_topic_rows(rng, list(_generate_comment_messages(rng))),
    )


def _random_body(rng: random.Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_BODIES)
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 12)))


def _random_time_after(
    rng: random.Random, start: dt.datetime, minutes: int
) -> dt.datetime:
    return start + dt.timedelta(
        minutes=rng.randrange(minutes), seconds=rng.choice([0, 0, 1, 30, 59])
    )


def _generate_comment_records(rng: random.Random) -> Iterator[tuple]:
    start_times = [
        "10-09 09:00",
        "10-17 09:30",
        "10-31 23:00",
        "11-03 10:00",
        "11-05 00:30",
        "11-06 09:30",
        "11-13 09:20",
    ]
    for i in range(900):
        epoch = to_utc(
            local_time(f"2023-{rng.choice(start_times)}")
        ).timestamp() + rng.randrange(0, 9000, 30)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            created_at = epoch + rng.choice([0, 0, 0, 0.999, 86_400])
            fields = (
                rng.choice(AUTHORS),
                created_at,
                rng.choice(SCORES),
                rng.choice(PERMALINKS),
                _random_body(rng),
            )
            yield from [(f"c{i}", *fields)] * rng.choice([1, 1, 1, 2])
    for group in range(5):
        for author in (None, *[f"user{2 * group + offset}" for offset in range(3)]):
            copied_body = (
                f"@{author} Buy ZORQ and QUMB today, really great wafer story {group}!"
            )
            yield f"p{group}{author}", author, to_utc(
                local_time("2023-10-17 11:00")
            ).timestamp(), 1, None, copied_body
    yield from [
        (
            "flood",
            "robot",
            to_utc(local_time("2023-11-13 09:40")).timestamp(),
            1,
            None,
            "ZORQ good",
        )
    ] * 300
    yield "", "ann", -0.5, 1, None, "before the epoch"


def _generate_quotes(
    rng: random.Random, start: dt.datetime, minutes: int
) -> Iterator[tuple[dt.datetime, dict]]:
    for ticker, quote_probability in (
        ("zorq", 0.97),
        ("vuxl", 0.8),
        ("007", 0.1),
        ("blarg", 0.3),
    ):
        for minute in range(minutes):
            time = start + dt.timedelta(
                minutes=minute, seconds=rng.choice([0] * 9 + [30])
            )
            for _ in range(
                rng.choice([1] * 9 + [2]) if rng.random() < quote_probability else 0
            ):
                time_variant = rng.choice(
                    [time, time.replace(tzinfo=made_up.NEW_YORK), to_utc(time)]
                )
                yield time, make_quote_fields(
                    time,
                    ticker,
                    round(rng.gauss(50, 0.3), 2),
                    datetime=str(time_variant),
                )
    for overrides in EDGE_CASE_QUOTE_FIELDS:
        time = _random_time_after(rng, start, minutes)
        yield time, make_quote_fields(time, "zorq", 50.5) | overrides


def _generate_comment_messages(rng: random.Random) -> Iterator[tuple[dt.datetime, str]]:
    for i in range(500):
        time = _random_time_after(
            rng,
            local_time(rng.choice(["12:00", "12:00", "12:00", "2023-09-30 22:00"])),
            260,
        )
        body = _random_body(rng)
        author = rng.choice(AUTHORS)
        for _ in range(rng.choice([1, 1, 1, 3])):
            yield time, make_comment_json(
                f"m{i}", time, body, author=author, score=rng.choice(SCORES)
            )
    edge_case_overrides = [
        *[{"created_est": text} for text in (*EDGE_CASE_TIMESTAMPS, None, 5)],
        *[{"score": score} for score in ("+5", " 5", "many", 2**31, 1.5, True, [1])],
        *[{"id": comment_id} for comment_id in (None, "", 17, "M1", "m1")],
        {"body": None},
        {"permalink": None, "extra": {"id": "inner", "score": 2.5}},
    ]
    for i, overrides in enumerate(edge_case_overrides):
        defaults = json.loads(
            make_comment_json(f"odd{i}", local_time("14:50:30"), "ZORQ good")
        )
        yield local_time(
            "14:50:30"
        ), f" {json.dumps(defaults | overrides, ensure_ascii=False)}\n"
    for i in range(5):
        yield local_time("12:00"), make_comment_json(
            f"ancient{i}", "0001-01-02 00:00:00", "ZORQ"
        )
    yield from [
        (
            local_time("14:59:50"),
            make_comment_json("flood", local_time("14:59:50"), "ZORQ bad"),
        )
    ] * 300


def _build_topic_rows(
    rng: random.Random, events: list[tuple[dt.datetime, str]]
) -> list[tuple]:
    """Build topic messages in arrival order, delaying some by hours and adding malformed payloads."""
    events = events + [
        (local_time("13:00"), value) for value in (*INVALID_JSON_OBJECTS, "{}")
    ]
    delays = [
        dt.timedelta(seconds=seconds)
        for seconds in (-2, 0, 1.5, 2, 3, 5, 20, 70, 4 * 3600)
    ]
    arrivals = sorted(
        ((time + rng.choice(delays), value) for time, value in events),
        key=lambda pair: pair[0],
    )
    return [
        message(7 * i, value, arrival) for i, (arrival, value) in enumerate(arrivals)
    ]


def _downloads(rng: random.Random) -> Iterator[tuple]:
    bars = [f"09:{minute}" for minute in range(29, 60)] + [
        "10:00",
        "15:58",
        "15:59",
        "16:00",
        "16:01",
    ]
    polls_by_day = {
        "2023-11-05": ["09:50"],
        "2023-11-06": ["09:35", "09:35:30", "09:50", "16:05"],
        "2023-11-13": ["09:29", "09:40:10", "09:41", "10:00", "15:59:20", "16:05"],
    }
    for day, polls in polls_by_day.items():
        yield make_download_row(
            local_time(f"{day} 09:00"), local_time("2023-11-03 15:59"), 50.0, 20.0, 5.0
        )
        for polled_at in (local_time(f"{day} {poll}") for poll in polls):
            bar_times = [
                time
                for bar in bars
                if (time := local_time(f"{day} {bar}")) <= polled_at
            ]
            for time in bar_times + [polled_at] * 2 * bool(polled_at.second):
                delayed_price = (
                    None
                    if polled_at - time < dt.timedelta(minutes=3)
                    else 20 + time.minute / 100
                )
                revised_price = rng.choice([50.0, 50.25])
                price_or_nan = rng.choice([float("nan"), 5.0])
                yield make_download_row(
                    polled_at, time, revised_price, delayed_price, price_or_nan
                )
            yield make_download_row(polled_at, polled_at + dt.timedelta(minutes=1))


def _files() -> Iterator[tuple]:
    header = ",".join(QUOTE_FIELDS)
    line = "2023-11-27 09:31:00,zorq,50.5,2023,11,27,9,31,0"
    edge_case_lines = [
        f"{line},tenth",
        f"{line},",
        "2023-11-27 09:31:00,zorq",
        ",,,,,,,,",
        header,
        f"#{line}",
        *[
            line.replace("50.5", text)
            for text in ('"1,204.5"', '"50.5"', '""', '"50.5', "null", " 50.5 ", "\\")
        ],
        line.replace("zorq", "zörq/\t"),
    ]
    contents = [
        "",
        "\n\r\n",
        header,
        f"{header}\n",
        f"{header}\n{line}\n",
        f"{header}\n{line}\n",
        f"\n\n{header}\r\n\r\n{line}\r\n{line}\r\n",
        f"{header}\n{line[:25]}",
        f"{line}\n{line}\n",
        f"{header.upper()}\n{line}\n",
        f"{header},extra\n{line}\n",
        '"' + header.replace(",", '","') + f'"\n{line}\n',
        *[
            f"{header}\n{edge_case_line}\n{line}\n"
            for edge_case_line in edge_case_lines
        ],
    ]
    collectors = ["east", "west 2", "_spare", "a[1]*", "zone=1"]
    for i, content in enumerate(contents):
        yield f"{collectors[i % 5]}/2023112{7 + i % 2}/{i}.csv", to_utc(
            local_time("12:00")
        ), content
