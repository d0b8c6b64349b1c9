"""Co-locate text fragments that may share a substring, and prune those that cannot.

A window's anchor is its winnowing fingerprint: the minimum hash of the shorter substrings it contains (Schleimer,
Wilkerson and Aiken, 2003). Identical windows have the same anchor. An anchor's `home` is a partition key that
identifies the few kilobytes of the corpus where it first occurs, so identical windows also share a home, as do most
adjacent windows of a duplicated passage. A window whose anchor occurs in only one document cannot have a duplicate
in another. Hash collisions can only cause false positives.

Texts are hash-partitioned into slabs of a few megabytes. Each slab reports its distinct anchors and receives the
home assignments for the shared ones. Anchors are shuffled as packed arrays with six bytes per entry.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, pmod, xxhash64

from tickerpulse.llm.buffers import (
    from_bytes,
    lengths_to_offsets,
    run_offsets,
    to_byte_buffer,
)
from tickerpulse.llm.skew import group_round_robin

FRAGMENT_SCHEMA = "doc_id long, text_hash long, start long, data binary"
FRAGMENT_WINDOWS = 1 << 14

_ANCHORS_PER_TASK = 600_000
_HOME_BYTES = 1 << 12
_HOMES_PER_SLAB = 1 << 15
_NO_HOME = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# `place` is 2 * the home index within the slab, plus 1 if the anchor occurs in multiple documents of that slab.
_REPORT_DTYPE = np.dtype([("anchor", "<u4"), ("place", "<u2")])
_ASSIGNMENT_DTYPE = np.dtype([("anchor", "<i8"), ("home", "<i8")])


def route_shared_fragments(
    fragments: DataFrame, window: int, anchor_bytes: int, slab_bytes: int
) -> DataFrame:
    """Return the slices of `FRAGMENT_SCHEMA` rows whose windows may occur in another document, with their `home`.

    Each slice has at most `FRAGMENT_WINDOWS` windows, and each window belongs to at most one slice.
    """
    num_rows, total_bytes = fragments.agg(
        count("*"), coalesce(F.sum(length("data")), lit(0))
    ).first()
    estimated_anchors = (
        (total_bytes - num_rows * (window - 1)) * 2 / (window - anchor_bytes + 2)
    )
    router = _Router(
        window, anchor_bytes, buckets=int(estimated_anchors // _ANCHORS_PER_TASK) + 1
    )
    num_slabs = max(router.buckets, math.ceil(total_bytes / slab_bytes))
    slabs = group_round_robin(
        fragments.withColumn("slab", pmod(xxhash64("doc_id"), lit(num_slabs))),
        "slab",
        num_slabs,
    )
    reports = slabs.applyInArrow(
        lambda slab: router.report(slab), "bucket long, slab long, anchors binary"
    )
    assignments = group_round_robin(reports, "bucket", router.buckets).applyInArrow(
        _assign_shared_anchors, "slab long, homes binary"
    )
    return slabs.cogroup(
        group_round_robin(assignments, "slab", num_slabs)
    ).applyInArrow(
        lambda slab, slab_assignments: router.cut(slab, slab_assignments),
        f"{FRAGMENT_SCHEMA}, home long",
    )


class FragmentBatch:
    """A batch of `FRAGMENT_SCHEMA` rows sorted by document, with their bytes in one contiguous buffer."""

    def __init__(self, table: pa.Table, window: int):
        table = table.sort_by(
            [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
        )
        self.window = window
        self.data, self.offsets = to_byte_buffer(table["data"])
        self.table = table.drop_columns("data")
        window_counts = np.diff(self.offsets) - (window - 1)
        lengths = np.column_stack(
            (window_counts, np.full(len(table), window - 1))
        ).ravel()
        self.starts_window = np.repeat(np.tile([True, False], len(table)), lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def places(self, positions: np.ndarray) -> pa.Table:
        """Map buffer positions to their document and `start` offset within it."""
        rows = self.row_at(positions)
        start = self.table["start"].to_numpy()[rows] + positions - self.offsets[rows]
        return (
            self.table.select(["doc_id", "text_hash"])
            .take(rows)
            .append_column("start", pa.array(start))
        )

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return `FRAGMENT_SCHEMA` rows covering the windows that start in the buffer ranges [`starts`, `ends`)."""
        byte_ranges = np.column_stack((starts, ends + self.window - 1))
        data = pa.array(
            [self.data[low:high].tobytes() for low, high in byte_ranges.tolist()],
            pa.binary(),
        )
        return self.places(starts).append_column("data", data)


@dataclass(frozen=True)
class _Router:
    window: int
    anchor_bytes: int
    buckets: int

    def report(self, slab: pa.Table) -> pa.Table:
        """Return the slab's distinct anchors, packed into one row per bucket."""
        batch = FragmentBatch(slab, self.window)
        starts, _, anchors = map(np.concatenate, zip(*self._runs(batch)))
        order = np.argsort(anchors, kind="stable")
        boundaries = run_offsets(anchors[order])
        first_idx = order[boundaries[:-1]]
        last_idx = order[boundaries[1:] - 1]
        doc_ids = batch.table["doc_id"].to_numpy()[batch.row_at(starts)]
        entries = np.empty(len(first_idx), _REPORT_DTYPE)
        entries["anchor"] = anchors[first_idx]
        entries["place"] = starts[first_idx] // _HOME_BYTES % _HOMES_PER_SLAB * 2 + (
            doc_ids[first_idx] != doc_ids[last_idx]
        )
        buckets = anchors[first_idx] >> 32
        boundaries = run_offsets(buckets)
        slab_ids = np.full(len(boundaries) - 1, slab["slab"][0].as_py())
        return pa.table(
            {
                "bucket": buckets[boundaries[:-1]],
                "slab": slab_ids,
                "anchors": from_bytes(entries, boundaries),
            }
        )

    def cut(self, slab: pa.Table, assignments: pa.Table) -> pa.Table:
        """Return one fragment per run of consecutive windows assigned to the same home."""
        batch = FragmentBatch(slab, self.window)
        shared = np.append(
            to_byte_buffer(assignments["homes"])[0].view(_ASSIGNMENT_DTYPE),
            np.array((1 << 62, _NO_HOME), _ASSIGNMENT_DTYPE),
        )
        order = np.argsort(shared["anchor"])
        shared_anchors = shared["anchor"][order]
        shared_homes = shared["home"][order]
        run_chunks = []
        for starts, ends, anchors in self._runs(batch):
            idx = np.searchsorted(shared_anchors, anchors)
            homes = np.where(
                shared_anchors[idx] == anchors, shared_homes[idx], _NO_HOME
            )
            boundaries = run_offsets(homes, batch.row_at(starts))
            run_chunks.append(
                np.stack(
                    (
                        starts[boundaries[:-1]],
                        ends[boundaries[1:] - 1],
                        homes[boundaries[:-1]],
                    )
                )
            )
        runs = np.concatenate(run_chunks, axis=1)
        starts, ends, homes = runs[:, runs[2] != _NO_HOME]
        return batch.parts(starts, ends).append_column("home", pa.array(homes))

    def _runs(
        self, batch: FragmentBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, anchors) for runs of windows sharing an anchor, with its bucket in the high 32 bits."""
        for base in range(0, len(batch.data) - self.window + 1, FRAGMENT_WINDOWS):
            min_hashes = self._least_hashes(
                batch.data[base : base + FRAGMENT_WINDOWS + self.window - 1]
            )
            is_window = batch.starts_window[base : base + len(min_hashes)]
            boundaries = run_offsets(min_hashes, is_window)
            runs = np.flatnonzero(is_window[boundaries[:-1]])
            mixed = _mix_hash(min_hashes[boundaries[runs]])
            anchors = (mixed >> 32) % self.buckets << 32 | mixed & 0xFFFFFFFF
            yield base + boundaries[runs], base + boundaries[runs + 1], anchors.view(
                np.int64
            )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        word_hashes = _mix_hash(
            np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        )
        num_substrings = len(data) - self.anchor_bytes + 1
        hashes = word_hashes[-num_substrings:] * _HASH_MULTIPLIER
        for offset in range(0, self.anchor_bytes - 8, 8):
            hashes += word_hashes[offset : offset + num_substrings]
            hashes *= _HASH_MULTIPLIER
        width = 1
        target_width = self.window - self.anchor_bytes + 1
        while step := min(width, target_width - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes


def _assign_shared_anchors(reports: pa.Table) -> pa.Table:
    """Return each slab's home assignments for the anchors in this bucket that occur in multiple documents."""
    reports = reports.sort_by("slab")
    data, offsets = to_byte_buffer(reports["anchors"])
    entries = data.view(_REPORT_DTYPE)
    slab_ids = np.repeat(
        reports["slab"].to_numpy(), np.diff(offsets) // _REPORT_DTYPE.itemsize
    )
    order = np.argsort(entries["anchor"], kind="stable")
    slab_counts = np.diff(run_offsets(entries["anchor"][order]))
    first_idx = order[lengths_to_offsets(slab_counts)[:-1]]
    home_idx, in_multiple_docs = np.divmod(entries["place"][first_idx], 2)
    homes = np.empty(len(entries), np.int64)
    is_shared = slab_counts + in_multiple_docs > 1
    homes[order] = np.repeat(
        np.where(is_shared, slab_ids[first_idx] * _HOMES_PER_SLAB + home_idx, _NO_HOME),
        slab_counts,
    )
    shared_idx = np.flatnonzero(homes != _NO_HOME)
    assignments = np.empty(len(shared_idx), _ASSIGNMENT_DTYPE)
    assignments["anchor"] = reports["bucket"][0].as_py() << 32 | entries["anchor"][
        shared_idx
    ].astype(np.int64)
    assignments["home"] = homes[shared_idx]
    boundaries = run_offsets(slab_ids[shared_idx])
    return pa.table(
        {
            "slab": slab_ids[shared_idx][boundaries[:-1]],
            "homes": from_bytes(assignments, boundaries),
        }
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    return values ^ values >> 32
