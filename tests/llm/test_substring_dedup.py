"""Test the BWT merge against a naive suffix sort, and substring deduplication against a brute-force reference."""

import hashlib
import os.path
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, random_text
from tickerpulse.llm import bwt_merge, queries
from tickerpulse.llm.fragment_routing import route_shared_fragments
from tickerpulse.llm.substring_dedup import remove_duplicate_substrings


def reference_substring_dedup(rows: list[tuple], min_bytes: int = 50) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[start : start + min_bytes], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_bytes]] < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        retained_bytes = bytes(
            value
            for value, is_duplicate in zip(data, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


def run_substring_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    results = remove_duplicate_substrings(documents(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in results
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=80), min_size=1, max_size=5),
    st.integers(1, 60),
)
def test_bwt_merge_matches_full_sort_order_and_lcp(shards, depth):
    arrays = [np.frombuffer(shard.encode(), np.uint8) for shard in shards]
    orders = [bwt_merge.sort_rotations(array, depth) for array in arrays]
    interleave, lcp = bwt_merge.merge(
        [array[order - 1] for array, order in zip(arrays, orders)], depth
    )
    rotations = [
        iter([(shard * (depth + 1))[start : start + depth] for start in order])
        for shard, order in zip(shards, orders)
    ]
    merged = [next(rotations[shard]) for shard in interleave]
    assert merged == sorted(merged) and len(merged) == sum(map(len, shards))
    assert list(lcp) == [
        len(os.path.commonprefix(pair)) for pair in zip(["", *merged], merged)
    ]


def test_removes_duplicates_of_at_least_50_bytes_from_later_documents_only(spark):
    passage = "".join(map(chr, range(60, 110)))
    rows = [
        (2, f"1{passage}2"),
        (1, f"{passage}{passage}"),
        (3, passage[:49]),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    results_by_id = {row[0]: row[2:] for row in run_substring_dedup(spark, rows)}
    assert results_by_id.pop(2) == ([(1, 51)], b"12")
    assert all(not spans for spans, _ in results_by_id.values())


def test_edge_case_rows_match_brute_force(spark):
    long_text = random_text(1, 40_000)
    shared = random_text(2, 60)
    rows = [
        (0, None),
        (1, ""),
        (-4, "é" * 30),
        (5, "©" + "é" * 24 + "è"),
        (None, shared),
        (9, shared),
        (9, shared),
    ]
    rows += [
        (9, shared[:200] + " other"),
        (10, shared[:90] + "|" + shared[91:]),
        (11, shared[40:90] + shared[140:190]),
    ]
    rows += [
        (20, long_text),
        (21, long_text[::-1][:999] + long_text[7:] + "end"),
        (19, long_text[-70:]),
        (2**62, long_text[16_380:16_440]),
    ]
    assert_rows_equal(run_substring_dedup(spark, rows), reference_substring_dedup(rows))


def test_splitting_heavily_duplicated_passages_preserves_exact_results(spark):
    hot_passage = random_text(3, 25)
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{random_text(n, 8)} {rng.choices('ab', k=3)} {hot_passage} {random_text(n % 40, 3)}",
        )
        for n in range(100, 700)
    ]
    rows += [(n, random_text(4, 30)) for n in range(1000, 1300)] + [
        (5, "a" * 50),
        (6, "a" * 40_000),
        (7, "ab" * 20_000),
    ]
    assert_rows_equal(
        run_substring_dedup(spark, rows, group_bytes=10_000, slab_bytes=30_000),
        reference_substring_dedup(rows),
    )


@pytest.mark.parametrize("length", [8, 21])
def test_binary_alphabet_matches_brute_force_with_custom_min_bytes(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(20 * length))))
        for n in range(5 * length)
    ]
    assert_rows_equal(
        run_substring_dedup(spark, rows, min_bytes=length),
        reference_substring_dedup(rows, length),
    )


def test_routing_skips_unique_text_and_emits_few_fragments_per_duplicate(spark):
    docs_df = documents(
        spark,
        [*[(n, random_text(n, 500)) for n in range(50)], (50, random_text(0, 500))],
    )
    unsplit_df = docs_df.selectExpr(
        "doc_id", "0L AS text_hash", "0L AS start", "binary(text) AS data"
    )
    fragment_counts = (
        route_shared_fragments(unsplit_df, 50, 32, 1 << 20)
        .groupBy("doc_id")
        .agg(count("*"))
        .collect()
    )
    assert (
        dict(fragment_counts).keys() == {0, 50}
        and max(dict(fragment_counts).values()) <= 2
    )


def test_sample_dataset_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(
            queries.table(spark, data_dir, "documents").collect()
        )
    ]
    assert_rows_equal(
        queries.repeated_passages(spark, data_dir).drop("spans"), expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, random_text(1, 20)), (2, random_text(2, 20))]],
    ids=["no rows", "no repeats"],
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_rows_equal(run_substring_dedup(spark, rows), reference_substring_dedup(rows))
