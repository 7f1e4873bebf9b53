"""Ranks, running totals and row numbers over groups that may be too large for one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.operators.skew import fits_broadcast, shuffle_partitions, stored
from stayrank.sources.scratch import materialize

Order = Sequence[Column | str]

# A model fit only uses more than FIT_TASKS tasks once each reaches FIT_TASK_GROWTH times the minimum useful size.
FIT_TASKS = 24
FIT_TASK_GROWTH = 100


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows of a
    hot group. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def repartition_deterministically(
    rows: DataFrame, key: Sequence[str], max_tasks: float
) -> DataFrame:
    """Repartition and sort by a unique key so that a seeded model fit doesn't depend on the input partitioning.

    A fit launches one task per partition in every iteration, and each task's result size is independent of its
    row count. ``max_tasks`` is the maximum useful parallelism; when it is high, fewer, larger partitions are used.
    """
    target_tasks = min(max_tasks, max(FIT_TASKS, max_tasks / FIT_TASK_GROWTH))
    num_partitions = min(max(math.ceil(target_tasks), 1), shuffle_partitions(rows))
    return rows.repartition(num_partitions, *key).sortWithinPartitions(*key)


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` whose partial results for adjacent row ranges can be merged."""

    value: str
    aggregate: str
    merge: str

    @classmethod
    def sum(cls, value: str) -> "Fold":
        """The sum of the values, or 0 if there are none."""
        return cls(value, "sum({})", "coalesce({earlier}, 0) + coalesce({later}, 0)")

    @classmethod
    def count(cls) -> "Fold":
        """The number of rows."""
        return cls.sum("1")

    @classmethod
    def max(cls, value: str) -> "Fold":
        """The maximum value."""
        return cls(value, "max({})", "greatest({earlier}, {later})")

    @classmethod
    def first(cls, value: str) -> "Fold":
        """The first non-null value."""
        return cls(value, "first({}, true)", "coalesce({earlier}, {later})")

    @classmethod
    def last(cls, value: str) -> "Fold":
        """The last non-null value."""
        return cls(value, "last({}, true)", "coalesce({later}, {earlier})")

    def of(self, value: str) -> Column:
        return F.expr(self.aggregate.format(value))

    def merged(self, earlier: str, later: str) -> Column:
        return F.expr(self.merge.format(earlier=earlier, later=later))


def with_preceding_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **folds: Fold
) -> DataFrame:
    """Add one column per fold, aggregating the group's preceding rows and excluding the current row.

    Regular groups use a plain window, which needs one shuffle. That would put a hot group in a single
    task, so hot groups are aggregated in range-partitioned slices. Both paths give the same results.
    """
    if not keys:
        return _aggregate_by_slice(rows, keys, order, folds)
    rows = stored(rows, "unfolded")
    hot_hashes = _find_hot_groups(rows, keys)
    if not hot_hashes:
        return _aggregate_by_window(rows, keys, order, folds)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    regular_df = _aggregate_by_window(rows.filter(~is_hot), keys, order, folds)
    return regular_df.union(
        _aggregate_by_slice(rows.filter(is_hot), keys, order, folds)
    )


def _find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hashes of groups larger than half an average partition (fewer than two per partition).

    A table that is small enough to broadcast has no hot groups, since it fits in a single task.
    """
    if fits_broadcast(rows):
        return []
    threshold = rows.count() / (2 * shuffle_partitions(rows))
    group_sizes = rows.groupBy(F.xxhash64(*keys).alias("key")).count()
    return [
        group.key for group in group_sizes.filter(F.col("count") > threshold).collect()
    ]


def _aggregate_by_window(
    rows: DataFrame, keys: Sequence[str], order: Order, folds: Mapping[str, Fold]
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_df = rows.withColumns(
        {name: fold.of(fold.value).over(preceding_rows) for name, fold in folds.items()}
    )
    return agg_df.withColumns(
        {name: fold.merged("NULL", name) for name, fold in folds.items()}
    )


def _aggregate_by_slice(
    rows: DataFrame, keys: Sequence[str], order: Order, folds: Mapping[str, Fold]
) -> DataFrame:
    """Range-partition rows into even slices regardless of group, aggregate each, and merge in the preceding slices.

    Only a slice's first and last groups can span other slices, so at most two rows per slice are carried over.
    """
    group_cols = list(keys) or ["_all"]
    sliced_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    # The window needs a shuffle by slice. Hash partitioning could send several slices of a hot group to one task.
    sliced_df = sliced_df.repartitionById(shuffle_partitions(rows), "_slice")
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    local_aggs = {
        name: fold.of(fold.value).over(preceding_rows) for name, fold in folds.items()
    }
    flags = {
        "_is_last": F.lead("_slice").over(slice_window).isNull(),
        "_all": F.lit(True),
    }
    agg_df = materialize(
        sliced_df.withColumns(local_aggs | flags), "slices"
    ).withColumn("_group", F.struct(*group_cols))

    totals = F.struct(
        "_group",
        *[fold.merged(name, fold.value).alias(name) for name, fold in folds.items()],
    )
    boundary_groups = (
        agg_df.filter("_is_last")
        .groupBy("_slice")
        .agg(F.array_distinct(F.array(F.min(totals), F.max(totals))).alias("ends"))
        .select("_slice", F.inline("ends"))
    )
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = boundary_groups.select(
        "_slice",
        "_group",
        *[
            fold.of(name).over(preceding_slices).alias(f"_carried_{name}")
            for name, fold in folds.items()
        ],
    )
    return agg_df.join(F.broadcast(carryover_df), ["_slice", "_group"], "left").select(
        *rows.columns,
        *[
            fold.merged(f"_carried_{name}", name).alias(name)
            for name, fold in folds.items()
        ],
    )


def with_dense_ids(
    rows: DataFrame, order: Order, id_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive ids to all rows by ``order``, which must have no ties.

    Rows are sorted in parallel and numbered within each partition. Only each partition's size and
    first serial number are collected to the driver, to compute its id offset.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols), "numbered")

    offsets = {}
    next_id = start
    for slice_id, min_id, size in sorted(
        indexed_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    ):
        offsets[slice_id] = next_id - min_id
        next_id += size
    offsets_sql = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    return indexed_df.withColumn(
        id_col, F.expr(f"_serial + array({offsets_sql})[_slice]")
    ).drop(*position_cols)
