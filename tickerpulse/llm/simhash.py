"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact search over vantage-point trees.

Fingerprints are deduplicated first, so identical copies become one point. The upper levels of a tree partition
the points into shards that overlap at their boundaries, and each shard builds its subtree within its task. A shard
emits only a spanning forest of the near-duplicate pairs it finds, and the forests are merged into connected components.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tickerpulse.llm.columns import row_key, unique_column_name, text_or_empty
from tickerpulse.llm.key_filter import split_by_keys
from tickerpulse.llm.skew import (
    broadcast_or_salted_join,
    first_row_per_key,
    salted_join,
)
from tickerpulse.llm.vantage_tree import ShardTree, find_component_roots
from tickerpulse.operators.graph import connected_components
from tickerpulse.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (as a long) and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest `doc_id` in
    the connected component. Null ids are ignored, so it is null only if all ids in the group are null. Null, empty
    and blank texts have fingerprint zero and match normally. Duplicate rows are preserved; empty input returns no rows.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id.

    All columns are preserved. Only texts that are candidates for removal are shuffled.
    """
    key_col = unique_column_name(docs, "key")
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        col("key").alias(key_col), expr("key = leader.key").alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    retained_docs, candidates = split_by_keys(
        docs.withColumn(key_col, row_key()), duplicate_keys, key_col
    )
    keys_to_drop = duplicate_keys.filter("NOT leads").select(key_col).hint("merge")
    deduplicated = first_row_per_key(candidates, key_col, col("doc_id")).join(
        keys_to_drop, key_col, "left_anti"
    )
    return retained_docs.drop(key_col).union(deduplicated.drop(key_col))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles, counting duplicates.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle is one shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def find_spanning_edges(
    points: DataFrame,
    max_distance: int,
    target_shard_size: int = 1 << 15,
    max_shard_size: int = 1 << 21,
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within `max_distance`.

    `points` must be a materialized DataFrame of distinct `fingerprint`s. The tree targets `target_shard_size` points
    per shard, estimated from a sample of 32 fingerprints per shard (at most 2**18 in total). A shard that still
    exceeds `max_shard_size` is split into buckets, and each pair of buckets is searched in a task.
    """
    fraction = min(1.0, _SAMPLE_PER_SHARD / target_shard_size)
    sample = (
        points.select("fingerprint")
        .sample(fraction, seed=0)
        .orderBy(xxhash64("fingerprint"))
        .limit(_MAX_SAMPLE)
    )
    tree = ShardTree(
        _fingerprints_as_uint64(sample.toArrow()),
        max_distance,
        min(_SAMPLE_PER_SHARD, target_shard_size),
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shard_ids, row_indices = zip(*tree.route(_fingerprints_as_uint64(batch)))
            shard_column = pa.array(
                np.repeat(shard_ids, [len(indices) for indices in row_indices])
            )
            yield batch.take(np.concatenate(row_indices)).append_column(
                "shard", shard_column
            )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(shard["fingerprint"].to_numpy())
        roots = fingerprints[
            find_component_roots(fingerprints.view(np.uint64), max_distance)
        ]
        return pa.table(
            {
                "fingerprint": fingerprints[fingerprints != roots],
                "root": roots[fingerprints != roots],
            }
        )

    sharded = materialize(
        points.select("fingerprint").mapInArrow(
            assign_shards, "fingerprint long, shard long"
        )
    )
    return (
        _with_tile(sharded, max_shard_size)
        .groupBy("shard", "tile")
        .applyInArrow(find_shard_edges, "fingerprint long, root long")
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and group representative (`leader`)."""
    hashed = docs.select(
        row_key().alias("key"),
        fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = materialize(hashed)
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    points = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    components = connected_components(
        materialize(find_spanning_edges(points, max_distance))
    )
    members = materialize(
        points.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    min_keys = members.groupBy("component").agg(F.min("own").alias("first"))
    member_min_keys = salted_join(
        members, min_keys, "component", ["fingerprint"]
    ).select("fingerprint", "first")
    representatives = points.join(member_min_keys, "fingerprint", "left").select(
        "fingerprint", coalesce("first", "own").alias("leader")
    )
    return salted_join(doc_fingerprints, representatives, "fingerprint", ["key"])


def _with_tile(sharded: DataFrame, max_shard_size: int) -> DataFrame:
    """Replicate each point to one `tile` (bucket pair) per bucket of its shard. Only oversized shards have several."""
    bucket_counts = sharded.groupBy("shard").agg(
        ceil(count("*") / max_shard_size).alias("lanes")
    )
    oversized = materialize(bucket_counts.filter("lanes > 1"))
    num_buckets = coalesce("lanes", lit(1))
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    all_buckets = sequence(lit(0), num_buckets - 1)
    tiles = transform(
        all_buckets,
        lambda other: least(bucket, other) * num_buckets + greatest(bucket, other),
    )
    joined = broadcast_or_salted_join(
        sharded, oversized, "shard", ["fingerprint"], oversized.count()
    )
    return joined.select("fingerprint", "shard", explode(tiles).alias("tile"))


def _fingerprints_as_uint64(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
