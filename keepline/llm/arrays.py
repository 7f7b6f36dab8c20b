"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# An odd number with well mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return np.flatnonzero(is_new)


def find_true_ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and exclusive end of each run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same cover as ``ranges``, in order, with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def window_hashes(codes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive codes, from overlapping halves of growing width."""
    mixer = np.uint64(HASH_MULTIPLIER + 2 * seed)
    hashes = (codes.astype(np.uint64) + mixer) * mixer
    width = 1
    while width < length:
        step = min(width, length - width)
        left = hashes[:-step]
        hashes = ((left ^ (left >> np.uint64(29))) + hashes[step:]) * mixer
        width += step
    return hashes


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by the long column ``key``, so that no key is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last_group = int(find_run_starts(keys)[-1])
        continues = (
            bool(held) and not last_group and held[-1][key][-1].as_py() == keys[0]
        )
        if continues or sum(map(len, held)) + last_group < min_rows:
            held.append(batch)
        else:
            yield pa.Table.from_batches([*held, batch[:last_group]])
            held = [batch[last_group:]]
    if held:
        yield pa.Table.from_batches(held)


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Tuples as an Arrow batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def values_of(column: pa.Array) -> Iterator:
    """The Python values of a column one by one, so that a batch of texts is never held twice."""
    return (value.as_py() for value in column)
