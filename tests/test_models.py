"""Test fitted models against exact NumPy solutions, held-out data and synthetic data with known structure."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, size
from pytest import approx

from tests.comparing import assert_rows_equal, fetch_sql_records
from tests.made_up import local_time, make_df
from tickerpulse.functions.clock import week_start
from tickerpulse.models import (
    price_direction,
    sentiment_classifier,
    ticker_vectors,
    word_weights,
)
from tickerpulse.models.author_segments import FEATURE_COLUMNS, segment_authors
from tickerpulse.models.mention_forecast import forecast_mentions
from tickerpulse.models.store import ModelFolder
from tickerpulse.models.themes import fit_weekly_themes
from tickerpulse.operators.vocabulary import with_terms
from tickerpulse.operators.word_table import WordTable
from tickerpulse.plans import learning
from tickerpulse.plans.inputs import Inputs
from tickerpulse.workspace import make_unique_path

HOUR = dt.timedelta(hours=1)
TEST_START = local_time("2023-11-06")


@pytest.fixture
def folder(spark):
    return lambda: ModelFolder(spark, make_unique_path(spark, "model"))


def read_report(work_dir: Path) -> dict:
    (path,) = work_dir.glob("*/report.json")
    return json.loads(path.read_text())


def get_resolved_labels(spark, data_dir: Path) -> dict:
    labels = Inputs(spark, data_dir).table("comment_labels").collect()
    return {row.comment_id: row for row in labels if row.label in (-1, 0, 1)}


def test_classifier_beats_majority_baseline_on_held_out_fold(
    spark, data_dirs, tmp_path
):
    rows = learning.learned_sentiment_classifier(
        spark, str(data_dirs["sample"]), str(tmp_path)
    ).collect()
    labels = get_resolved_labels(spark, data_dirs["sample"])
    report = read_report(tmp_path)
    is_correct = [
        row.predicted == labels[row.id].label
        for row in rows
        if row.id in labels and labels[row.id].fold == 0
    ]
    assert {row.id for row in rows if row.trained_on} == {
        comment_id for comment_id, row in labels.items() if row.fold != 0
    }
    assert report["accuracy"] == approx(np.mean(is_correct))
    assert report["accuracy"] > report["baseline_accuracy"] + 0.2


@pytest.mark.parametrize("training_labels", [[1, 1, 1], [1, -1, 1]])
def test_classifier_ignores_held_out_labels_and_handles_missing_classes(
    spark, folder, training_labels
):
    token_lists = [["up"], ["down", "down"], ["up", "high"], ["up"], []]
    comments_df = make_df(
        spark, "id string, tokens array<string>", zip("abcde", token_lists)
    )
    results = [
        sentiment_classifier.train_and_score(
            comments_df,
            make_df(
                spark,
                "comment_labels",
                zip("abcd", [*training_labels, held_out_label], [1, 2, 3, 0]),
            ),
            folder(),
        ).collect()
        for held_out_label in (-1, 0)
    ]
    assert_rows_equal(*results)
    predictions = {row.id: row[2:] for row in results[0]}
    assert len(predictions) == 5 and predictions["a"] == predictions["d"]
    for predicted, *probabilities in predictions.values():
        assert sum(probabilities) == approx(1) and probabilities[predicted + 1] == max(
            probabilities
        )


def assert_least_squares(rows: list, examples: list[tuple[list[str], int]]) -> None:
    doc_frequencies = Counter(
        word for tokens, _ in examples for word in set(tokens) if len(word) > 1
    )
    assert {row.token: row.comments for row in rows} == {
        word: count for word, count in doc_frequencies.items() if count >= 5
    }
    features = np.array(
        [[row.token in tokens for row in rows] for tokens, _ in examples], float
    )
    labels = np.array([label for _, label in examples])

    def ridge_loss(weights: np.ndarray) -> float:
        return ((features @ weights - labels) ** 2).sum() + 10 * (weights**2).sum()

    optimal_weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(rows)), features.T @ labels
    )
    assert ridge_loss(np.array([row.weight for row in rows])) <= 1.001 * ridge_loss(
        optimal_weights
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_learned_valences_minimize_ridge_loss(spark, data_dirs, tmp_path, data):
    weights_df = learning.learned_lexicon_valences(
        spark, str(data_dirs[data]), str(tmp_path)
    )
    labels = get_resolved_labels(spark, data_dirs[data])
    comments = fetch_sql_records("scored_comments", data_dirs[data])
    examples = [
        (row["tokens"], labels[row["id"]].label)
        for row in comments
        if row["id"] in labels
    ]
    assert_least_squares(weights_df.collect(), examples)
    saved_lexicon_df = spark.read.parquet(*map(str, tmp_path.glob("*/lexicon")))
    assert_rows_equal(
        saved_lexicon_df.select("token", "valence"),
        weights_df.select("token", "weight"),
    )


@pytest.mark.parametrize("labels", [[1], [0], [-1, 0, 1]])
def test_valences_for_constant_and_random_labels(spark, labels):
    rng = random.Random(5)
    examples = [
        (rng.choices(["up", "down", "flat", "x"], k=i % 4), rng.choice(labels))
        for i in range(60)
    ]
    comments_df = make_df(
        spark,
        "id string, tokens array<string>",
        [(str(n), row[0]) for n, row in enumerate(examples)],
    )
    labels_df = make_df(
        spark, "comment_labels", [(str(n), row[1], 0) for n, row in enumerate(examples)]
    )
    weights_df = word_weights.fit_word_weights(comments_df, labels_df)
    assert_least_squares(weights_df.collect(), examples)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_direction_model_matches_newtons_method(spark, data_dirs, tmp_path, data):
    candles = [
        row
        for row in fetch_sql_records("quote_candles", data_dirs[data])
        if row["unit"] == "hour"
    ]
    hourly_returns = {
        (row["ticker"], row["period_start"]): row["close"] / row["open"] - 1
        for row in candles
    }
    sentiments = defaultdict(list)
    for row in fetch_sql_records("symbol_mentions", data_dirs[data]):
        sentiments[
            row["ticker"], row["created_est"].replace(minute=0, second=0)
        ].append(row["sentiment"])
    keys = [
        (ticker, hour)
        for ticker, hour in sentiments
        if {(ticker, hour), (ticker, hour + HOUR)} <= hourly_returns.keys()
    ]
    features = np.array(
        [
            [
                1,
                np.mean(sentiments[key]),
                np.log(len(sentiments[key])),
                100 * hourly_returns[key],
            ]
            for key in keys
        ]
    )
    labels = np.array(
        [hourly_returns[ticker, hour + HOUR] > 0 for ticker, hour in keys]
    )
    train_mask = np.array([hour < TEST_START for _, hour in keys])
    weights, penalty, x = (
        np.zeros(4),
        np.diag([0, 0.01, 0.01, 0.01]),
        features[train_mask],
    )
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(x) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (p - labels[train_mask]) / len(x) + penalty @ weights
        )
    expected = {
        key: approx(
            (
                len(sentiments[key]),
                np.mean(sentiments[key]),
                hourly_returns[key],
                bool(label),
                1 / (1 + np.exp(-margin)),
            ),
            abs=1e-6,
        )
        for key, label, margin in zip(keys, labels, features @ weights)
        if key[1] >= TEST_START
    }
    rows = learning.next_hour_direction_model(
        spark, str(data_dirs[data]), str(tmp_path)
    ).collect()
    assert {row[:2]: row[2:] for row in rows} == expected
    assert read_report(tmp_path)["test_examples"] == len(expected) > 0


def test_direction_model_predicts_null_for_single_class_training_data(spark, folder):
    schema = "hour_start timestamp_ntz, mentions bigint, mean_sentiment double, hour_return double, went_up boolean"
    examples_df = make_df(
        spark,
        schema,
        [(TEST_START - HOUR, 1, 0.5, 0.0, True), (TEST_START, 1, 0.5, 0.0, False)],
    )
    assert_rows_equal(
        price_direction.train_and_test(examples_df, TEST_START.date(), folder()).select(
            "p_up"
        ),
        [(None,)],
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_forecast_covers_every_hour_and_beats_previous_day_baseline(
    spark, data_dirs, tmp_path, data
):
    mentions = fetch_sql_records("symbol_mentions", data_dirs[data])
    hourly_counts = Counter(
        (row["ticker"], row["created_est"].replace(minute=0, second=0))
        for row in mentions
    )
    train_counts = Counter(
        row["ticker"] for row in mentions if row["created_est"] < TEST_START
    )
    test_hours = [
        TEST_START + step * HOUR
        for step in range(
            (max(hour for _, hour in hourly_counts) - TEST_START) // HOUR + 1
        )
    ]
    expected = [
        (
            ticker,
            hour,
            hourly_counts[ticker, hour],
            hourly_counts[ticker, hour - 24 * HOUR],
        )
        for ticker in train_counts
        if train_counts[ticker] >= 20
        for hour in test_hours
    ]
    rows = learning.mention_volume_forecast(
        spark, str(data_dirs[data]), str(tmp_path)
    ).collect()
    assert_rows_equal([row[:4] for row in rows], expected)
    errors = {
        f"{name}_error": np.mean([abs(row[name] - row.actual) for row in rows])
        for name in ("forecast", "naive")
    }
    assert read_report(tmp_path) == approx(errors)
    assert (
        errors["forecast_error"] < errors["naive_error"]
        and min(row.forecast for row in rows) >= 0
    )


def test_forecast_has_no_target_leakage(spark, folder):
    base_rows = [
        ("zorq", TEST_START + step * HOUR)
        for step in range(-200, 6)
        for _ in range(step % 4)
    ]
    spike_rows = [("zorq", TEST_START + 5 * HOUR)] * 500
    input_dfs = [
        make_df(spark, "ticker string, created_est timestamp_ntz", rows)
        for rows in (base_rows, base_rows + spike_rows)
    ]
    assert_rows_equal(
        *[
            forecast_mentions(mentions_df, TEST_START.date(), folder()).drop("actual")
            for mentions_df in input_dfs
        ]
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_authors_are_assigned_to_nearest_centroid(spark, data_dirs, tmp_path, data):
    rows = (
        learning.author_segments(spark, str(data_dirs[data]), str(tmp_path))
        .orderBy("author")
        .collect()
    )
    profiles = {
        row["author"]: row
        for row in fetch_sql_records("author_profiles", data_dirs[data])
        if row["comments"] >= 3
    }
    assert [row.author for row in rows] == sorted(profiles)
    comments, distinct_texts, tickers, mentions, mean_sentiment = (
        np.array([profiles[row.author][name] for row in rows])
        for name in (
            "comments",
            "distinct_texts",
            "tickers",
            "mentions",
            "mean_sentiment",
        )
    )
    features = np.column_stack(
        [
            np.log(comments),
            distinct_texts / comments,
            tickers / np.maximum(mentions, 1),
            mean_sentiment,
        ]
    )
    scaled_features = np.array([row[1:5] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert scaled_features == approx(
        (features - features.mean(axis=0)) / features.std(axis=0), abs=1e-9
    )
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            np.linalg.norm(scaled_features[:, None] - centroids, axis=2).argmin(axis=1)
            == segments
        )
        >= 0.98
    )
    saved_centroids_df = (
        spark.read.parquet(*map(str, tmp_path.glob("*/segments")))
        .orderBy("segment")
        .select(*FEATURE_COLUMNS)
    )
    assert np.array(saved_centroids_df.collect()) == approx(centroids)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_authors_with_identical_features_share_a_segment(spark, folder, kinds):
    schema = "author string, comments int, distinct_texts int, tickers int, mentions int, mean_sentiment double"
    profiles_df = make_df(
        spark,
        schema,
        [(f"user{n}", 3, 3, 0, 0, min(n, kinds - 1) / 10) for n in range(50)],
    )
    groups = {row[1:] for row in segment_authors(profiles_df, folder()).collect()}
    assert len(groups) == len({group[-1] for group in groups}) == kinds
    assert {group[:3] for group in groups} == {(0, 0, 0)}


@pytest.fixture(scope="module")
def two_trades(spark):
    """Build comments where tickers `chip0` to `chip3` and `oil0` to `oil3` appear with sector-specific vocabulary."""
    rng = random.Random(2)
    sector_words = {
        "chip": ["wafer", "fab", "node", "etch"],
        "oil": ["barrel", "rig", "crude", "well"],
    }
    rows = [
        (local_time("10:00"), [], []),
        (local_time("10:00"), ["lonely"], ["lonely"]),
    ]
    for sector, words in sector_words.items():
        for i in range(400):
            ticker = f"{sector}{i % 4}"
            rows.append(
                (
                    local_time("10:00") + i * HOUR,
                    [ticker, "think", "42", *rng.choices(words, k=2)],
                    [ticker],
                )
            )
    comments_df = make_df(
        spark,
        "created_est timestamp_ntz, tokens array<string>, tickers array<string>",
        rows,
    )
    return comments_df, WordTable.of_words(comments_df, explode("tickers"))


def test_themes_separate_the_two_sectors(two_trades, folder):
    rows = fit_weekly_themes(*two_trades, folder(), themes=2).collect()
    assert [row.share for row in rows if row.ticker == "lonely"] == [0.5, 0.5]
    rows = [row for row in rows if row.ticker != "lonely"]
    dominant_themes = [row for row in rows if row.share > 0.8]
    assert (
        sum(row.share for row in rows) == approx(len(dominant_themes))
        and len(dominant_themes) == 8 * 3
    )
    assert sum(row.mentions for row in dominant_themes) == 800
    for row in dominant_themes:
        assert ("wafer" in row.words[:5], "barrel" in row.words[:5]) == (
            "chip" in row.ticker,
            "oil" in row.ticker,
        )


def test_same_sector_tickers_are_nearest_neighbours(two_trades, folder):
    vectors_df = ticker_vectors.learn_ticker_vectors(*two_trades, folder())
    rows = ticker_vectors.find_nearest_tickers(vectors_df, top=3).collect()
    assert len(rows) == 8 * 3
    assert all(row.ticker[:-1] == row.similar_ticker[:-1] for row in rows)


def test_nearest_neighbour_search_matches_brute_force_across_blocks(spark):
    points = np.random.default_rng(0).normal(size=(25, 4))
    vectors = {f"t{i}": point / np.linalg.norm(point) for i, point in enumerate(points)}
    expected = []
    for ticker, vector in vectors.items():
        neighbours = sorted(
            vectors.keys() - {ticker}, key=lambda other: -vectors[other] @ vector
        )
        expected += [
            (ticker, rank, other, float(vectors[other] @ vector))
            for rank, other in enumerate(neighbours[:5], 1)
        ]
    vectors_df = make_df(
        spark, "ticker string, vector array<double>", vectors.items()
    ).withColumn("texts", lit(1))
    assert_rows_equal(
        ticker_vectors.find_nearest_tickers(vectors_df, block_size=10).drop("texts"),
        expected,
    )


def test_sample_neighbours_mostly_share_a_sector_without_training_on_sectors(
    spark, data_dirs
):
    sectors = dict(
        Inputs(spark, data_dirs["sample"])
        .listings()
        .select("ticker", "sector")
        .collect()
    )
    rows = learning.similar_tickers_by_context(
        spark, str(data_dirs["sample"])
    ).collect()
    assert (
        np.mean(
            [
                sectors[row.ticker] == sectors[row.similar_ticker]
                for row in rows
                if row.texts >= 5
            ]
        )
        > 0.5
    )
    inputs = Inputs(spark, data_dirs["sample"])
    comments_with_terms_df = with_terms(
        inputs.current_comments(tickers=True), inputs.listed
    ).filter(size("terms") > 0)
    expected = {
        row[0]: 5 for row in comments_with_terms_df.select(explode("tickers")).collect()
    }
    assert Counter(row.ticker for row in rows) == expected


def test_themes_cover_every_ticker_week_in_sample(spark, data_dirs):
    grouped_themes = learning.discussion_themes(
        spark, str(data_dirs["sample"])
    ).groupBy("ticker", "week_start", "mentions")
    mentions_df = Inputs(spark, data_dirs["sample"]).mentions(scored=False)
    expected_df = (
        mentions_df.groupBy("ticker", week_start("created_est"))
        .count()
        .withColumn("shares", lit(1.0))
    )
    assert_rows_equal(grouped_themes.agg(F.sum("share")), expected_df)
