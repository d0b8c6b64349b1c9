"""Test SimHash fingerprints and their connected components against a brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_subset_of_input, documents, random_text, split_words
from tests.made_up import make_df
from tickerpulse.llm import queries, simhash, vantage_tree

BASE_WORDS = random_text(1, 3000).split()
ROWS = [(100 + n, " ".join(BASE_WORDS[: 3000 - 4 * n])) for n in range(40)] + [
    (n, random_text(n, 50)) for n in range(200, 230)
]
ROWS += [
    (1, None),
    (2, ""),
    (3, "\t\n"),
    (4, "One"),
    (5, "one"),
    (6, "É b"),
    (7, "é b"),
]
ROWS += [(8, "a b c d"), (9, "A\x0bb  c\nD"), (None, "one"), (None, "lonely")]
ROWS += [
    (10, "twice over"),
    (10, "twice over"),
    (10, "id\xa0reused"),
    (11, random_text(9, 70_000)),
]


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def all_close_pairs(points: np.ndarray, radius: int) -> set[tuple[int, int]]:
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            )
        )
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {
        frozenset(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }


def reference_near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = np.array([reference_fingerprint(row[1]) for row in rows], np.uint64)
    return [
        (
            rows[member][0],
            f"{fingerprints[member]:016x}",
            min({rows[other][0] for other in component} - {None}, default=None),
        )
        for component in find_connected_components(
            range(len(rows)), all_close_pairs(fingerprints, 2)
        )
        for member in component
    ]


def make_clustered_points() -> np.ndarray:
    """Generate random points, short chains of neighbours, and a cluster too dense to partition."""
    rng = np.random.default_rng(0)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (2, 4, 600), np.uint64)
    chains = rng.integers(0, 2**64, 600, np.uint64) ^ np.bitwise_xor.accumulate(
        bit_flips[0] ^ bit_flips[1]
    )
    dense_cluster = rng.integers(0, 2**15, 500, np.uint64)
    return np.unique(
        np.concatenate(
            [chains.ravel(), dense_cluster, rng.integers(0, 2**64, 1000, np.uint64)]
        )
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_vantage_tree_pairs_match_brute_force(radius):
    points = make_clustered_points()
    actual = {
        pair
        for a, b in vantage_tree.find_pairs_within_radius(points, radius)
        for pair in zip(a, b)
    }
    assert actual == all_close_pairs(points, radius)


@pytest.mark.parametrize(
    "shard_points, task_points",
    [(200, 10_000), (1000, 300)],
    ids=["shards", "shards in lanes"],
)
def test_sharding_preserves_connected_components(spark, shard_points, task_points):
    points = make_clustered_points()
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = make_df(spark, "fingerprint long", zip(signed_points))
    edges = simhash.find_spanning_edges(
        fingerprints_df, 2, shard_points, task_points
    ).collect()
    expected = [
        (signed_points[a], signed_points[b]) for a, b in all_close_pairs(points, 2)
    ]
    assert find_connected_components(signed_points, edges) == find_connected_components(
        signed_points, expected
    )


@pytest.mark.parametrize("rows", [[], ROWS], ids=["none", "odd"])
def test_components_match_brute_force(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.near_copies(spark, str(tmp_path)), reference_near_duplicate_groups(rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    retained_ids = [
        row.doc_id
        for row in assert_subset_of_input(
            simhash.drop_near_duplicates(docs_df), docs_df
        )
    ]
    # ID 10 represents two groups because two different texts share it.
    assert sorted(retained_ids, key=str) == sorted(
        [*{row[2] for row in reference_near_duplicate_groups(ROWS)}, 10], key=str
    )
    assert sum(doc_id in range(100, 140) for doc_id in retained_ids) < 10


def test_sample_dataset_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_rows_equal(
        queries.near_copies(spark, data_dir),
        reference_near_duplicate_groups(
            queries.table(spark, data_dir, "documents").collect()
        ),
    )
