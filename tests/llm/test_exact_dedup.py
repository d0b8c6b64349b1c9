"""Test exact deduplication against hand-written results and SQL, and check its Bloom filter's accuracy."""

import hashlib
import re

import duckdb
import pytest
from pyspark.sql.functions import array_repeat, explode

from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_subset_of_input, documents
from tests.made_up import make_df
from tickerpulse.llm import exact_dedup, queries, sql

LONG_TEXT = "long " * 300_000
# Input doc_id and text, followed by the expected keep_id, group_size and kept.
CASES = [
    (1, "same", 5, 3, False),
    (5, "same", 5, 3, True),
    (None, "same", 5, 3, False),
    (2, "Same", 2, 1, True),
    (3, "same ", 3, 1, True),
    (4, None, 6, 2, False),
    (6, "", 6, 2, True),
    (7, "twice", 7, 2, True),
    (7, "twice", 7, 2, False),
    (7, "id reused", 7, 1, True),
    (None, "no id", None, 1, True),
    (8, LONG_TEXT + "a", 10, 2, False),
    (9, LONG_TEXT + "b", 9, 1, True),
    (10, LONG_TEXT + "a", 10, 2, True),
]


@pytest.mark.parametrize("filter_words", [1, exact_dedup.FILTER_WORDS])
def test_edge_cases_form_expected_duplicate_groups(spark, filter_words):
    groups = exact_dedup.find_duplicate_groups(
        documents(spark, [case[:2] for case in CASES]), filter_words
    )
    expected = [
        (case[0], *case[2:], hashlib.sha256((case[1] or "").encode()).hexdigest())
        for case in CASES
    ]
    assert_rows_equal(groups, expected)


def test_deduplication_preserves_all_columns(spark):
    docs = documents(spark, [case[:2] for case in CASES])
    deduped_rows = assert_subset_of_input(exact_dedup.drop_exact_duplicates(docs), docs)
    assert_rows_equal(
        [row[:2] for row in deduped_rows], [case[:2] for case in CASES if case[-1]]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    """Include group sizes that would wrap a 4-bit counter or overflow an entire lane."""
    group_sizes = [2] * 500 + [3, 15, 16, 17, 32, 33, 256, 10_000]
    duplicate_counts = make_df(
        spark, "value long, n int", enumerate(group_sizes, -len(group_sizes))
    )
    df = (
        spark.range(50_000)
        .toDF("value")
        .union(duplicate_counts.select(explode(array_repeat("value", "n"))))
    )
    unique, candidates = exact_dedup.split_duplicate_candidates(df, "value")
    assert candidates.where("value < 0").count() == sum(group_sizes)
    assert unique.count() > 0.97 * 50_000


def test_sample_data_matches_sql_without_python_udfs(spark, samples, capsys):
    result = queries.exact_copies(spark, str(samples / "sf0.01"))
    connection = duckdb.connect()
    connection.read_parquet(str(samples / "sf0.01/documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(sql.read_statement("exact_copies"))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())
    result.explain()
    assert not re.search("Python|Arrow|Pandas|NestedLoop", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_duplicate_groups(documents(spark, [])).collect() == []
