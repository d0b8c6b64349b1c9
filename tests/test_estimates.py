"""Check that approximate jobs stay within their error bounds, using exact results computed in Python."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit
from pytest import approx

from tests.comparing import run_sql, fetch_sql_records
from tests.made_up import NEW_YORK, local_time
from tickerpulse.functions.clock import timestamp_lit, add_seconds
from tickerpulse.operators import sketches
from tickerpulse.plans import cleaning, community, language, trends


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def get_week_start(timestamp: dt.datetime) -> dt.date:
    return timestamp.date() - dt.timedelta(days=timestamp.weekday())


def assert_quantiles(
    row, values: list, percentiles: tuple[int, ...], rank_error: float
) -> None:
    sorted_values = sorted(values)
    tolerance = rank_error * len(values) + 1
    for percentile in percentiles:
        rank = percentile / 100 * len(values)
        assert (
            row[f"p{percentile}"]
            in sorted_values[
                max(math.ceil(rank - tolerance) - 1, 0) : math.floor(rank + tolerance)
            ]
        )


def test_approx_distinct_authors(spark, data_dir):
    authors_by_key = defaultdict(list)
    for mention in fetch_sql_records("symbol_mentions", data_dir):
        timestamp = mention["created_est"]
        if mention["author"] is not None:
            for period in (
                ("day", timestamp.date()),
                ("week", get_week_start(timestamp)),
                ("month", timestamp.date().replace(day=1)),
            ):
                authors_by_key[(*period, mention["ticker"])].append(mention["author"])
    rows = trends.approx_distinct_authors(spark, str(data_dir)).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(authors)) for key, authors in authors_by_key.items()
    )
    for row in rows:
        assert row.authors == approx(len(set(authors_by_key[row[:3]])), rel=0.05, abs=1)


def test_author_sketches_stay_small_and_merge_across_days(spark):
    mentions_df = spark.range(300_000).select(
        lit("zorq").alias("ticker"),
        (col("id") % 150_000).cast("string").alias("author"),
        add_seconds(timestamp_lit(local_time("00:00")), col("id")).alias("created_est"),
    )
    daily_sketches_df = sketches.build_daily_author_sketches(mentions_df)
    assert max(len(row.sketch) for row in daily_sketches_df.collect()) < 17_000
    assert sketches.estimate_distinct_authors(daily_sketches_df).filter(
        "unit = 'week'"
    ).first().authors == approx(150_000, rel=0.03)


def test_approx_sentiment_quantiles(spark, data_dir):
    sentiments_by_key = defaultdict(list)
    for mention in fetch_sql_records("symbol_mentions", data_dir):
        sentiments_by_key[
            mention["ticker"], get_week_start(mention["created_est"])
        ].append(mention["sentiment"])
    rows = trends.approx_sentiment_quantiles(spark, str(data_dir)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in sentiments_by_key.items()
    )
    for row in rows:
        assert_quantiles(row, sentiments_by_key[row[:2]], (10, 50, 90), rank_error=0.01)


def test_approx_ingest_lag(spark, data_dir):
    messages = (
        run_sql("message_objects", data_dir)
        .select("topic, msg_offset, floor(epoch(appended_at))")
        .fetchall()
    )
    arrival_times = {
        row[:2]: dt.datetime.fromtimestamp(row[2], NEW_YORK).replace(tzinfo=None)
        for row in messages
    }
    lags = defaultdict(list)
    for topic, query_name, time_col in (
        ("comments", "comments_typed", "created_est"),
        ("stocks", "quotes_typed", "datetime"),
    ):
        for row in fetch_sql_records(query_name, data_dir):
            if row["status"] == "ok":
                arrival_time = arrival_times[topic, row["msg_offset"]]
                lags[topic, arrival_time.date()].append(
                    (arrival_time - row[time_col]).total_seconds()
                )
    rows = cleaning.approx_ingest_lag(spark, str(data_dir)).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(values), max(values)) for key, values in lags.items()
    )
    for row in rows:
        assert_quantiles(row, lags[row[:2]], (50, 95, 99), rank_error=0.001)


def assert_heavy_hitters(rows: list, comments: list) -> None:
    weekly_counts = Counter(
        get_week_start(comment["created_est"]) for comment in comments
    )
    exact_counts = Counter(
        (get_week_start(comment["created_est"]), token)
        for comment in comments
        for token in set(comment["tokens"])
    )
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * weekly_counts[key[0]]
    } <= {row[:2] for row in rows}
    for row in rows:
        assert row.week_comments == weekly_counts[row.week_start]
        assert exact_counts[row[:2]] >= 0.008 * row.week_comments
        assert abs(row.comments - exact_counts[row[:2]]) <= 0.002 * row.week_comments


def test_approx_heavy_tokens(spark, data_dir):
    rows = language.approx_heavy_tokens(spark, str(data_dir)).collect()
    assert_heavy_hitters(rows, fetch_sql_records("scored_comments", data_dir))


@pytest.mark.parametrize("error, length", [(0.001, 5), (0.000001, 5), (0.001, 500)])
def test_frequent_tokens_when_vocabulary_exceeds_sketch_capacity(spark, error, length):
    tokens_expr = "array('rare' || id, 'scarce' || id, 'heavy' || id % 99, 'light' || id % 130, 'heavy0')"
    comments_df = spark.range(40_000).select(
        timestamp_lit(local_time("10:00")).alias("created_est"),
        expr(tokens_expr).alias("tokens"),
    )
    assert_heavy_hitters(
        sketches.find_frequent_tokens(
            comments_df, error=error, length=length
        ).collect(),
        comments_df.collect(),
    )


def assert_audience_overlap(rows: list, mentions: list) -> None:
    audiences = defaultdict(set)
    for mention in mentions:
        audiences[mention["ticker"]] |= {mention["author"]} - {None}
    eligible_tickers = sorted(
        ticker for ticker, authors in audiences.items() if len(authors) >= 10
    )
    exact_jaccard = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in itertools.combinations(eligible_tickers, 2)
    }
    similar_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.25
    }
    assert (
        len(similar_pairs & {row[:2] for row in rows}) >= 0.95 * len(similar_pairs) > 0
    )
    for a, b, authors_a, authors_b, similarity in rows:
        assert (authors_a, authors_b) == (len(audiences[a]), len(audiences[b]))
        assert similarity == approx(exact_jaccard[a, b], abs=0.05)


def test_approx_shared_audiences(spark, data_dir):
    rows = community.approx_shared_audiences(spark, str(data_dir)).collect()
    assert_audience_overlap(rows, fetch_sql_records("symbol_mentions", data_dir))


def test_audience_overlap_when_audiences_exceed_sketch_capacity(spark):
    mentions_df = spark.range(100_000).selectExpr(
        "id % 5 AS ticker", "id div 5 + id % 5 * 5000 AS author"
    )
    assert_audience_overlap(
        sketches.find_audience_overlaps(mentions_df).collect(), mentions_df.collect()
    )
