"""Count 64-bit keys per block of texts, aggregate the counts across blocks, and look up the totals."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from marquee.kernels.arrays import Batches, column_to_numpy
from marquee.llm.kernels.texts import to_binary_column, flatten_column, run_starts

# Distinct keys in ascending order, and a count for each.
KeyCounts = tuple[np.ndarray, np.ndarray]
BlockCounter = Callable[[Batches], KeyCounts]


def count_keys(keys: np.ndarray) -> KeyCounts:
    """Count the occurrences of each key. Sorts ``keys`` in place."""
    keys.sort()
    starts = run_starts(keys)
    return keys[starts], np.diff(starts.astype(np.uint32), append=np.uint32(len(keys)))


def merge_key_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    """Sum one or more sets of partial counts by key."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    codes, distinct_keys = pd.factorize(keys, sort=True, size_hint=1 << 16)
    return distinct_keys, np.bincount(codes, counts, len(distinct_keys)).astype(
        np.uint32
    )


def iter_blocks(
    batches: Batches, key_column: str = "block"
) -> Iterator[tuple[int, Batches]]:
    """Group consecutive rows by ``key_column`` into ``(key, batches)`` pairs."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            block_ids = column_to_numpy(batch, key_column)
            for start, end in pairwise([*run_starts(block_ids), len(block_ids)]):
                yield int(block_ids[start]), batch[start:end]

    return (
        (block_id, map(itemgetter(1), runs))
        for block_id, runs in groupby(iter_runs(), itemgetter(0))
    )


def deal_counts(batches: Batches, count: BlockCounter, shards: int) -> Batches:
    """Count each block's keys and range-partition the counts into one row per non-empty shard."""
    lower_bounds = np.arange(shards, dtype=np.uint64) * np.uint64((2**64 - 1) // shards)
    for block_id, block_batches in iter_blocks(batches):
        keys, counts = count(block_batches)
        offsets = np.append(np.searchsorted(keys, lower_bounds), len(keys))
        shard_ids = np.flatnonzero(np.diff(offsets)).astype(np.int32)
        offsets = np.append(offsets[shard_ids], len(keys))
        columns = [
            shard_ids,
            np.full_like(shard_ids, block_id),
            to_binary_column(keys, offsets),
            to_binary_column(counts, offsets),
        ]
        yield pa.record_batch(columns, ["shard", "block", "keys", "counts"])


def total_counts(shard: pa.Table, min_count: int) -> pa.Table:
    """Sum a shard's partial counts and return, per block, the totals of its keys that are at least ``min_count``."""
    keys, offsets = flatten_column(shard["keys"], np.uint64)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    sums = np.add.reduceat(
        flatten_column(shard["counts"], np.uint32)[0][order], starts, dtype=np.int64
    )
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    frequent_indices = np.flatnonzero(totals >= min_count)
    frequent_offsets = np.searchsorted(frequent_indices, offsets)
    first_indices = np.sort(order[starts[sums >= min_count]])
    columns = {
        "block": shard["block"],
        "keys": to_binary_column(keys[frequent_indices], frequent_offsets),
        "values": to_binary_column(totals[frequent_indices], frequent_offsets),
        "new_keys": np.diff(np.searchsorted(first_indices, offsets)),
    }
    return pa.table(columns).filter(np.diff(frequent_offsets) > 0)


class HashLookup:
    """A hash table from keys to numbers, built from key-value pairs that may contain duplicates."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        keys, first_indices = np.unique(keys, return_index=True)
        self._keys = pd.Index(keys)
        self._values = np.append(values[first_indices], default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


def build_totals_lookup(totals: pa.Table, default: int) -> HashLookup:
    """Build a lookup table from the output of :func:`total_counts` for one block."""
    return HashLookup(
        flatten_column(totals["keys"], np.uint64)[0],
        flatten_column(totals["values"], np.int64)[0],
        default,
    )
