"""Partition documents into shards of equal byte size using histogram sort (Kalé and Krishnan, 1993).

Rows are ordered by text hash and then by id, which randomizes their order and keeps identical texts adjacent.
Each pass counts the exact bytes between candidate split keys, the *probes*, and the next pass refines the bins
where a boundary is still out of tolerance. The passes read only keys and sizes; the full rows are shuffled once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.randomness import SEED, random_key
from stayrank.llm.columns import let, literal_array, null_to_empty, unique_column_name
from stayrank.operators.frames import summarise
from stayrank.operators.skew import shuffle_partitions
from stayrank.sources.scratch import materialize

PROBES_PER_PASS = 1024

# A sort key is a 64-bit text hash followed by the 64-bit id, encoded as hexadecimal.
_ID_BITS = 64


def shard_by_bytes(
    documents: DataFrame, num_shards: int, tolerance: float = 0.001, seed: int = SEED
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text``, plus 1), ``shard`` and ``slot`` (zero-based position in the shard).

    Every boundary is within ``tolerance`` times the shard size of its target offset, or as close as whole rows
    allow. A group of identical texts is split only if neither end is within tolerance. The result is independent of
    the input partitioning, and multiple tasks assign a shard's slots in parallel.

    A null text has size 1, and a null ``doc_id`` sorts as 0. Duplicate rows get adjacent slots in the same shard.
    Shards may be empty if there are too few rows. Other columns are preserved unless an output column replaces them.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_column = unique_column_name(documents, "key")
    partition_column = unique_column_name(documents, "part")
    key_parts = random_key("shard", seed, null_to_empty("text")), F.coalesce(
        "doc_id", F.lit(0)
    ).cast("bigint")
    keyed = documents.withColumns(
        {
            key_column: F.concat(
                *[F.lpad(F.hex(key_part), _ID_BITS // 4, "0") for key_part in key_parts]
            ),
            "size": F.octet_length(null_to_empty("text")).cast("bigint") + 1,
        }
    )
    histogram = _Histogram(
        materialize(keyed.select(F.col(key_column).alias("key"), "size"), "shard-keys")
    )
    shard_starts = [_Splitter(0, 0), *histogram.splitters(num_shards, tolerance)]
    # Subdivide the shards into one partition per task. These boundaries only need to be approximate.
    partition_starts = sorted(
        {
            *shard_starts,
            *histogram.splitters(shuffle_partitions(documents), tolerance=0.25),
        }
    )
    partition_shards = [
        bisect_right(shard_starts, start) - 1 for start in partition_starts
    ]
    slot_offsets = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(partition_starts, partition_shards)
    ]

    with_partition = keyed.withColumn(
        partition_column,
        _count_probes_up_to(
            F.col(key_column), [start.key for start in partition_starts[1:]]
        ),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(partition_column).orderBy(key_column))
        - 1
    )
    shard_columns = {
        "shard": literal_array(partition_shards, "int")[F.col(partition_column)],
        "slot": literal_array(slot_offsets, "bigint")[F.col(partition_column)]
        + row_index,
    }
    return (
        with_partition.repartitionById(len(partition_starts), partition_column)
        .withColumns(shard_columns)
        .drop(key_column, partition_column)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shard_by_bytes`` output to a new Parquet directory partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


@dataclass(frozen=True, order=True)
class _Splitter:
    key: int
    rows_below: int


@dataclass(frozen=True, order=True)
class _Bin:
    """Statistics for the rows between two probes: minimum and maximum key, total bytes and row count."""

    low: int
    high: int
    size: int
    rows: int

    def probes(self, num_bins: int) -> set[int]:
        """Return evenly spaced keys that split the bin by text hash if it has several, otherwise by id."""
        shift = _ID_BITS if self.low >> _ID_BITS < self.high >> _ID_BITS else 0
        low, high = self.low >> shift, self.high >> shift
        return {
            (low + 1 + (high - low) * index // num_bins) << shift
            for index in range(1, num_bins)
        }


class _Histogram:
    """Iteratively refined histogram of bytes by key range. It grows with the number of splitters, not of rows."""

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self.bins = self._count(
            _Bin(0, 2 ** (2 * _ID_BITS) - 1, 0, 0).probes(PROBES_PER_PASS)
        )

    def splitters(self, num_partitions: int, tolerance: float) -> list[_Splitter]:
        """Return partition boundaries, refining the bins until each is within tolerance or can't be improved."""
        if not self.bins:
            return []
        target_size = sum(bin_.size for bin_ in self.bins) / num_partitions
        while True:
            edges = list(accumulate((bin_.size for bin_ in self.bins), initial=0))
            nearest_edges, bins_to_refine = [], set()
            for target_offset in (
                target_size * partition for partition in range(1, num_partitions)
            ):
                bin_index = bisect_left(edges, target_offset) - 1
                nearest_edges.append(
                    min(
                        bin_index,
                        bin_index + 1,
                        key=lambda edge: abs(edges[edge] - target_offset),
                    )
                )
                is_splittable = self.bins[bin_index].low < self.bins[bin_index].high
                if (
                    is_splittable
                    and abs(edges[nearest_edges[-1]] - target_offset)
                    > tolerance * target_size
                ):
                    bins_to_refine.add(self.bins[bin_index])
            if not bins_to_refine:
                row_offsets = list(
                    accumulate((bin_.rows for bin_ in self.bins), initial=0)
                )
                return [
                    _Splitter(self.bins[edge].low, row_offsets[edge])
                    for edge in nearest_edges
                    if edge < len(self.bins)
                ]
            new_probes = (
                bin_.probes(max(PROBES_PER_PASS // len(bins_to_refine), 4))
                for bin_ in bins_to_refine
            )
            self.bins = self._count({bin_.low for bin_ in self.bins}.union(*new_probes))

    def _count(self, probes: set[int]) -> list[_Bin]:
        bin_index = _count_probes_up_to(F.col("key"), sorted(probes)).alias("place")
        bin_stats = summarise(
            self.keys,
            [bin_index],
            low="min(key)",
            high="max(key)",
            size="sum(size)",
            rows="count(*)",
        )
        return sorted(
            _Bin(int(low, 16), int(high, 16), size, rows)
            for _, low, high, size, rows in bin_stats.collect()
        )


def _count_probes_up_to(key: Column, probes: Sequence[int]) -> Column:
    """Count the sorted probes that are at most ``key``, by binary search."""
    if not probes:
        return F.length(key) * 0
    probe_keys = literal_array([f"{probe:032X}" for probe in probes], "string")
    steps = literal_array(
        [2**power for power in reversed(range(len(probes).bit_length()))], "int"
    )

    def binary_search(target: Column) -> Column:
        def advance(position: Column, step: Column) -> Column:
            return F.when(
                F.get(probe_keys, position + step - 1) <= target, position + step
            ).otherwise(position)

        return F.aggregate(steps, F.lit(0), advance)

    return let(key, binary_search)
