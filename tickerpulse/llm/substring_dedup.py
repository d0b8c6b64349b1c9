"""Remove substrings found in an earlier document (Lee et al., 2022) by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need one shuffle per symbol of a substring. Instead, `fragment_routing`
first partitions potentially duplicated text into independent groups of under a megabyte, so that equal strings
share a group. `bwt_merge` then merges the BWTs of each group's shards, and in each interval of equal strings all
occurrences outside the earliest document are marked as duplicates.

A heavily duplicated passage would skew its group, so it is split by salting. A marked string is resolved, since
its earlier occurrence can represent it. Only unmarked strings from the salted buckets go on to another pass, which
partitions them by their full content. Hashes are used only for routing; every removal requires an exact byte match.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    get,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tickerpulse.llm.buffers import run_offsets
from tickerpulse.llm.bwt_merge import SHARD_SYMBOLS, repeat_intervals
from tickerpulse.llm.columns import let, row_key, text_or_empty
from tickerpulse.llm.fragment_routing import (
    FRAGMENT_SCHEMA,
    FRAGMENT_WINDOWS,
    FragmentBatch,
    route_shared_fragments,
)
from tickerpulse.llm.skew import broadcast_or_salted_join, group_round_robin
from tickerpulse.session import bind_to_session, clone_session
from tickerpulse.workspace import materialize

MIN_BYTES = 50
# Every step materializes its output, so its shuffle files, which are as large as the corpus, can then be deleted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    group_bytes: int = 1 << 19,
    slab_bytes: int = 1 << 23,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` (8 to 4096) that also occurs in a
    document with a smaller id. Substrings are matched on the original input and never cross documents. `spans` are
    the maximal removed ranges, as `start` and exclusive `end`; they may split a multi-byte character.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id, such as duplicate rows,
    are not deduplicated against each other. Rows with a null id are excluded from matching. Empty input returns no rows.
    """
    if not 8 <= min_bytes <= 4096:
        raise ValueError("min_bytes must lie between 8 and 4096")
    texts = docs.select(col("doc_id").cast("long"), "text").select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    fragments = texts.select("key.*", lit(0).cast("long").alias("start"), "data")
    candidates = fragments.filter(isnotnull("doc_id") & (length("data") >= min_bytes))
    session = clone_session(docs.sparkSession, _SHUFFLE_CLEANUP_CONF)
    duplicate_spans = (
        bind_to_session(
            docs.sparkSession,
            _find_duplicate_spans(
                bind_to_session(session, candidates), min_bytes, group_bytes, slab_bytes
            ),
        )
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(
            let(sort_array(collect_set(struct("start", "end"))), _merge_spans).alias(
                "spans"
            )
        )
    )
    joined = texts.join(duplicate_spans, "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    retained_bytes = _bytes_outside_spans(col("data"), col("spans"))
    return joined.select(
        "key.doc_id",
        length("data").cast("long").alias("n_bytes"),
        "spans",
        retained_bytes.alias("kept"),
    )


def _find_duplicate_spans(
    fragments: DataFrame, window_bytes: int, group_bytes: int, slab_bytes: int
) -> DataFrame:
    """Return the `start` and `end` of each run of duplicate windows. Runs within a document may overlap."""
    span_dfs = []
    anchor_bytes = max(8, window_bytes * 2 // 3 // 8 * 8)
    bucket_bytes = group_bytes // 2
    while True:
        routed = materialize(
            route_shared_fragments(fragments, window_bytes, anchor_bytes, slab_bytes)
        )
        groups = _group_fragments(routed, group_bytes, bucket_bytes)
        pass_result = materialize(
            groups.applyInArrow(
                lambda group: _mark_repeated_windows(group, window_bytes),
                f"{FRAGMENT_SCHEMA}, end long",
            )
        )
        span_dfs.append(pass_result.filter("end IS NOT NULL").drop("data"))
        fragments = pass_result.filter("end IS NULL").drop("end")
        if not fragments.count():
            return reduce(DataFrame.union, span_dfs)
        # Duplicates within one document never resolve each other, so grow the buckets to guarantee termination.
        anchor_bytes = window_bytes
        bucket_bytes = 4 * bucket_bytes


def _group_fragments(
    routed: DataFrame, group_bytes: int, bucket_bytes: int
) -> GroupedData:
    """Hash `home` keys into groups averaging `group_bytes`. Keys over `bucket_bytes` are salted and flagged `is_split`."""
    key_sizes = materialize(
        routed.groupBy("home").agg(F.sum(length("data")).alias("size"))
    )
    is_oversized = col("size") > bucket_bytes
    total_bytes, num_oversized = key_sizes.agg(
        F.sum("size"), count_if(is_oversized)
    ).first()
    salt_counts = key_sizes.filter(is_oversized).select(
        "home", ceil(col("size") / bucket_bytes).alias("lanes")
    )
    salt = pmod(xxhash64("doc_id", "start", lit(bucket_bytes)), col("lanes"))
    num_groups = math.ceil((total_bytes or 1) / group_bytes)
    group_id = pmod(xxhash64("home", salt), lit(num_groups))
    assigned = broadcast_or_salted_join(
        routed, salt_counts, "home", ["doc_id", "start"], num_oversized
    ).select(
        "doc_id",
        "text_hash",
        "start",
        "data",
        group_id.alias("group"),
        isnotnull("lanes").alias("is_split"),
    )
    return group_round_robin(assigned, "group", num_groups)


def _mark_repeated_windows(group: pa.Table, window_bytes: int) -> pa.Table:
    """Return runs of duplicate windows (with `end` set) and unresolved fragments of salted keys (with `data` set)."""
    batch = FragmentBatch(group, window_bytes)
    shard_bounds = run_offsets(
        batch.offsets[:-1] // (SHARD_SYMBOLS - FRAGMENT_WINDOWS - window_bytes)
    )
    intervals = repeat_intervals(batch.data, batch.offsets[shard_bounds], window_bytes)[
        batch.starts_window
    ]
    lengths = np.diff(batch.offsets)
    doc_ranks = np.unique(batch.table["doc_id"].to_numpy(), return_inverse=True)[
        1
    ].astype(np.int32)
    window_doc_ranks = np.repeat(doc_ranks, lengths - (window_bytes - 1))
    min_doc_ranks = np.full(len(batch.data) + 1, len(group), np.int32)
    np.minimum.at(min_doc_ranks, intervals, window_doc_ranks)
    is_duplicate = np.zeros(len(batch.data), bool)
    is_duplicate[batch.starts_window] = window_doc_ranks > min_doc_ranks[intervals]
    is_unresolved = (
        batch.starts_window
        & ~is_duplicate
        & np.repeat(batch.table["is_split"].to_numpy(), lengths)
    )

    run_starts, run_ends = _find_true_runs(is_duplicate)
    locations = batch.places(run_starts)
    spans = locations.append_column(
        "end",
        pa.array(
            locations["start"].to_numpy() + run_ends - run_starts + window_bytes - 1
        ),
    )
    return pa.concat_tables(
        [batch.parts(*_find_true_runs(is_unresolved)), spans], promote_options="default"
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with no span nested inside another."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    ends = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1)
        | (span["end"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        starts,
        ends,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside `spans`. Casts between binary and string copy bytes without UTF-8 validation."""
    starts = concat(array(lit(0)), spans["end"]).cast("array<int>")
    ends = concat(spans["start"], array(length(data))).cast("array<int>")
    parts = let(
        data,
        lambda content: zip_with(
            starts, ends, lambda a, b: content.substr(a + 1, b - a).cast("string")
        ),
    )
    return array_join(parts, "").cast("binary")
