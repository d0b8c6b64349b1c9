"""Test source mixing against pure Python references for Sainte-Lague apportionment and capped redistribution."""

from collections import Counter

import pytest
from pytest import approx

from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_subset_of_input, documents, random_text, split_words
from tests.made_up import make_df
from tickerpulse.llm import mixing, queries

BLOCK, SHARD = 25, 40
SOURCE_WEIGHTS = {"Z": 1, "a": 2, "b": 3, "empty": 1, "é": 2, "ｚ": 3, "🦄": 1, None: 2}
ROWS = [
    (n, random_text(n, 10 + n % 90), "en", ["Z", "Z", "Z", "a", "é", "🦄", None][n % 7])
    for n in range(300)
]
ROWS += [
    (400, random_text(1, 40), "en", "b"),
    (401, random_text(2, 1500), "en", "ｚ"),
    (402, random_text(3, 9000), None, "Z"),
]
ROWS += [
    (403, None, "en", "empty"),
    (404, " ", "en", "a"),
    (None, "no id", "en", "a"),
    ROWS[3],
    ROWS[3],
]


def expected_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        rate = remaining / sum(weights[name] for name in sizes.keys() - capped)
        if not (
            over_cap := {
                name
                for name in sizes.keys() - capped
                if rate * weights[name] > 3 * sizes[name]
            }
        ):
            return {
                name: 3 * size if name in capped else rate * weights[name]
                for name, size in sizes.items()
            }
        capped |= over_cap


def sum_by_key(pairs) -> dict:
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return dict(sums)


SOURCE_SIZES = sum_by_key((row[3], len(split_words(row[1]))) for row in ROWS)
TARGETS = expected_targets(SOURCE_SIZES, SOURCE_WEIGHTS)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def mix(docs) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs), block_tokens=BLOCK, shard_blocks=SHARD
    )


def test_shard_quotas_match_highest_quotient_apportionment(mix):
    allocated, quotas = Counter(), Counter()
    for block_index in range(round(sum(TARGETS.values()) / BLOCK)):
        eligible_sources = [
            name
            for name in SOURCE_WEIGHTS
            if (allocated[name] + 1) * BLOCK <= 3 * SOURCE_SIZES[name]
        ]
        source = min(
            eligible_sources,
            key=lambda name: (-TARGETS[name] / (2 * allocated[name] + 1), name or ""),
        )
        allocated[source] += 1
        quotas[block_index // SHARD, source] += 1
    assert_rows_equal(mix.quotas(), [(*key, blocks) for key, blocks in quotas.items()])


def test_source_usage_is_close_to_targets(mix):
    """The tolerance covers up to one block of rounding, plus partial blocks redistributed from capped sources."""
    usage = mix.usage().collect()
    expected = [
        (row[0], len(split_words(row[1])), SOURCE_SIZES[row[3]], float(TARGETS[row[3]]))
        for row in ROWS
    ]
    assert_rows_equal([row[:4] for row in usage], expected)
    assert sum_by_key((row.source, row.taken) for row in usage) == approx(
        TARGETS, abs=1.5 * BLOCK
    )
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    assert (
        TARGETS["b"] == 3 * SOURCE_SIZES["b"]
        and TARGETS["ｚ"] == 3 * SOURCE_SIZES["ｚ"]
    )


def test_selected_blocks_have_equal_size_and_fill_quotas(mix):
    block_sizes = sum_by_key(
        ((piece.shard, piece.source, piece.block), piece.words)
        for piece in mix.pieces().collect()
    )
    assert set(block_sizes.values()) == {BLOCK}
    assert_rows_equal(
        mix.quotas(),
        [
            (*key, count)
            for key, count in Counter(key[:2] for key in block_sizes).items()
        ],
    )


def test_document_repeat_counts_match_usage(mix, docs):
    repeat_counts = Counter(
        row.doc_id for row in assert_subset_of_input(mix.documents(docs), docs)
    )
    for row in mix.usage().filter("size > 0 AND doc_id != 3").collect():
        assert abs(repeat_counts[row.doc_id] - row.taken / row.size) <= 0.5


def test_sampling_depends_on_seed_but_not_partitioning(mix, docs):
    def collect_usage(seed: int) -> list:
        plan = mixing.plan_mix(
            docs.repartition(5),
            weights,
            block_tokens=BLOCK,
            shard_blocks=SHARD,
            seed=seed,
        )
        return sorted(plan.usage().collect(), key=str)

    weights = make_df(
        docs.sparkSession, "source string, weight int", SOURCE_WEIGHTS.items()
    )
    assert (
        sorted(mix.usage().collect(), key=str) == collect_usage(0) != collect_usage(1)
    )


def test_unweighted_sources_are_excluded_even_when_others_are_capped(spark):
    docs = documents(
        spark,
        [
            (1, "a b", "en", "x"),
            (2, random_text(1, 20), "en", "y"),
            (3, "c", "en", "z"),
        ],
    )
    usage = mixing.plan_mix(
        docs, make_df(spark, "source string, weight double", [("x", 0.5), ("z", 0.0)])
    ).usage()
    assert_rows_equal(
        usage.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_sample_data_usage_is_within_one_percent_of_targets(spark, samples):
    usage = queries.source_mix(spark, str(samples / "sf0.01")).collect()
    sizes = sum_by_key((row.source, row.size) for row in usage)
    targets = expected_targets(
        sizes, {name: 1 + rank % 3 for rank, name in enumerate(sorted(sizes))}
    )
    assert {row.source: row.target for row in usage} == approx(targets)
    assert sum_by_key((row.source, row.taken) for row in usage) == approx(
        targets, rel=0.01
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_corpus_has_zero_usage(spark, rows):
    docs = documents(spark, rows)
    usage = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).usage()
    assert_rows_equal(usage, [(1, 0, 0, 0.0, 0, "web", [])] * len(rows))
