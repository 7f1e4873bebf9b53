"""NumPy helpers for work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64 bits with the SplitMix64 finaliser."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def hash_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    """Deal integers evenly over ``buckets`` by their hashes."""
    return (splitmix64(values) % np.uint64(buckets)).astype(np.int64)


def sum_by(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact integer sums of ``values`` for the groups 0 to ``size`` - 1."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, groups, values.astype(np.int64, copy=False))
    return sums


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths laid end to end, each element's run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - (np.cumsum(lengths) - lengths)[run]


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into even blocks whose rows' ``sizes`` add up to about ``limit`` at most. No row is cut."""
    sizes = sizes.to_numpy().astype(np.int64) + 1
    total = max(int(sizes.sum()), 1)
    block = (np.cumsum(sizes) - sizes) * -(-total // limit) // total
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(block, prepend=-1)), len(sizes)]
    ):
        yield batch.slice(start, stop - start)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks with about ``block_bytes`` of ``text`` at most."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]), block_bytes)
