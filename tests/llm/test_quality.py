"""Test text statistics against pure Python, robust estimates against NumPy, and the resulting quality filter."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_subset_of_input, documents, random_text, split_words
from tests.made_up import make_df
from tickerpulse.llm import quality, queries, robust_covariance, skew

# Synthetic low-quality texts that pass both fixed-threshold rules.
LOW_QUALITY_TEXTS = {
    901: random_text(1, 90).replace(" ", " | "),
    902: random_text(2, 90).replace(" ", "$$$ "),
    903: random_text(3, 90, (20, 30)),
}
CLEAN_ROWS = [(n, random_text(n, 60 + 7 * n)) for n in range(60)] + [
    (60, random_text(60, 100_000))
]


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_edge_case_statistics_match_reference(spark):
    texts = [
        None,
        "",
        " \n\n ",
        "a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "🦄\x0b\xa0é #*$%&|<>",
    ]
    texts += [
        "x\nx\r\nx\n \n \nx",
        random_text(1, 49),
        random_text(1, 50),
        f"{random_text(2, 60_000)} " * 2,
    ]
    texts += [
        f"{random_text(3, 25)} {random_text(4, n_unique)} {random_text(3, 25)}"
        for n_unique in (49, 50)
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(5, 60)),
        (99, random_text(6, 60)),
        (99, random_text(6, 60)),
    ]
    # There are too few documents to fit an estimate, so only the fixed-threshold rules apply.
    expected = [
        (*stats, not stats[-1], None)
        for stats in (reference_statistics(*row) for row in rows)
    ]
    assert_rows_equal(quality.assess_quality(documents(spark, rows)), expected)


def test_outliers_are_detected_per_language_and_source(spark):
    long_words = [
        (n, random_text(n, 80, (20, 30)), None, None) for n in range(100, 130)
    ]
    duplicates = [(n, random_text(0, 70)) for n in range(200, 230)] + [
        (None, random_text(7, 70)),
        CLEAN_ROWS[1],
    ]
    small_source = [
        (300, random_text(300, 70), "en", "tiny"),
        (301, LOW_QUALITY_TEXTS[901], "en", "tiny"),
        (302, LOW_QUALITY_TEXTS[902], "en", "tiny"),
    ]
    too_short = [(0, "too short"), (None, None)]
    docs = documents(
        spark,
        [
            *CLEAN_ROWS,
            *long_words,
            *duplicates,
            *small_source,
            *LOW_QUALITY_TEXTS.items(),
            *too_short,
        ],
    )
    actual = assert_subset_of_input(quality.drop_low_quality(docs), docs)
    assert_rows_equal(
        [row[:2] for row in actual],
        [row[:2] for row in [*CLEAN_ROWS, *long_words, *duplicates, small_source[0]]],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_estimates_tolerate_one_third_outliers_and_match_exact_c_step(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    vectors = np.vstack(
        [
            rng.multivariate_normal([1, 2], covariance, 2000),
            rng.normal([6, -6], 0.1, (1000, 2)),
        ]
    )
    groups = enumerate([vectors.tolist(), vectors[:2000].tolist()])
    rows = [
        (key, group, vector)
        for group, group_vectors in groups
        for key, vector in enumerate(group_vectors)
    ]
    points = make_df(spark, "key long, group long, vector array<double>", rows)
    estimates = robust_covariance.fit(points, [0.01, 0.01])
    contaminated, clean = estimates.table.orderBy("group").collect()
    cholesky_factor = np.array([[*clean.factor[0], 0], clean.factor[1]])
    assert cholesky_factor @ cholesky_factor.T == approx(covariance, rel=0.25)
    scored_rows = (
        estimates.with_squared_distance(points)
        .filter("group = 0")
        .orderBy("key")
        .collect()
    )
    distances = np.array([row.squared_distance for row in scored_rows])
    assert contaminated.centre == approx(
        vectors[distances.argsort()[:1501]].mean(axis=0), abs=0.05
    )
    assert (
        contaminated.centre == approx([1, 2], abs=0.3)
        and distances[2000:].min() > 3 * distances[:2000].max()
    )


def test_chi_square_quantiles_match_tabulated_values():
    actual = [
        robust_covariance.chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.975, 4), (0.999, 5)]
    ]
    assert actual == approx([3.841, 1.386, 11.143, 20.515], abs=0.001)


def test_sample_data_matches_reference_and_labels(spark, samples):
    sf_dir = str(samples / "sf0.01")
    results = queries.quality_verdicts(spark, sf_dir).collect()
    docs, labels = (
        queries.table(spark, sf_dir, name).collect() for name in ("documents", "labels")
    )
    assert_rows_equal(
        [row[:7] for row in results], [reference_statistics(*doc[:2]) for doc in docs]
    )
    predictions = {row.doc_id: row.kept for row in results if not row.base_failed}
    for label in (0, 1):
        matches = [
            predictions[row.doc_id] == label
            for row in labels
            if row.quality == label and row.doc_id in predictions
        ]
        assert np.mean(matches) > 0.97


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []
