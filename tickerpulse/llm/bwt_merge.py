"""Find duplicate substrings by merging the Burrows-Wheeler transforms (BWTs) of small shards.

Suffixes are only sorted within a shard. The global order is an interleave array, which maps each row of the merged
BWT to its source shard. Each iteration refines the order by one symbol (Holt and McMillan, 2014), and the iteration
at which two adjacent rows diverge gives their longest common prefix (LCP) length (Egidi and Manzini, 2017).
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

SHARD_SYMBOLS = 1 << 16


def repeat_intervals(
    data: np.ndarray, shard_offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each position, the ID of the merged BWT interval whose rows share its first `length` bytes.

    Shards are treated as circular, so the caller must ignore positions whose substring crosses a text boundary.
    """
    suffix_arrays, bwts = [], []
    for start, end in pairwise(shard_offsets):
        suffix_array = sort_rotations(data[start:end], length)
        suffix_arrays.append((suffix_array + start).astype(np.int32))
        bwts.append(data[start:end][suffix_array - 1])
    interleave, lcp = merge(bwts, length)
    interval_ids = np.empty(len(data), np.int32)
    interval_ids[np.concatenate(suffix_arrays)] = np.cumsum(
        lcp < length, dtype=np.int32
    )[_counting_argsort(interleave)]
    return interval_ids


def sort_rotations(shard: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of a shard's rotations, sorted by at least their first `depth` symbols.

    Positions and ranks take 16 bits each, so each 64-bit sort triples the sorted depth.
    """
    size = len(shard)
    positions = np.arange(size, dtype=np.uint64)
    rank = np.zeros(size, np.uint64)
    prefixes = np.ndarray(size, ">u8", np.resize(shard, size + 7), strides=1) >> 16
    sorted_depth = 6
    while True:
        keys = np.sort(prefixes << 16 | positions)
        starts = keys.view(np.int64) & 0xFFFF
        if sorted_depth >= depth:
            return starts
        keys >>= 16
        rank[starts[0]], rank[starts[1:]] = 0, np.cumsum(
            keys[1:] != keys[:-1], dtype=np.uint64
        )
        prefixes = (
            rank << 32
            | np.roll(rank, -sorted_depth) << 16
            | np.roll(rank, -2 * sorted_depth)
        )
        sorted_depth *= 3


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs up to `depth` symbols. Return the interleave array and each row's LCP with the previous row."""
    symbols = np.concatenate(bwts)
    shard_ids = np.arange(len(bwts), dtype=np.min_scalar_type(len(bwts)))
    interleave = np.repeat(shard_ids, [len(bwt) for bwt in bwts])
    counts = np.bincount(symbols)
    bucket_starts = (np.cumsum(counts) - counts)[counts > 0]
    merged_bwt = np.empty_like(symbols)
    is_boundary = np.empty(len(symbols), bool)
    block_ids = np.zeros(len(symbols), np.int32)
    lcp = np.full(len(symbols), depth, np.min_scalar_type(depth))
    for _ in range(depth):
        merged_bwt[_counting_argsort(interleave)] = symbols
        last_to_first = _counting_argsort(merged_bwt)
        interleave = interleave.take(last_to_first)
        block_ids = block_ids.take(last_to_first)
        np.not_equal(block_ids[1:], block_ids[:-1], out=is_boundary[1:])
        is_boundary[bucket_starts] = True
        block_ids[:] = is_boundary
        np.cumsum(block_ids, out=block_ids)
        lcp -= is_boundary.view(np.uint8)
    return interleave, lcp


def _counting_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort. NumPy uses a linear-time radix sort for 8-bit and 16-bit values."""
    return np.argsort(values, kind="stable")
