"""Joins and fan-outs that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.sources.scratch import materialize

# Keys below this share of the rows aren't salted, so there are at most 500 hot keys.
HOT_SHARE = 0.002
SALTS_PER_PARTITION = 4
# Maximum uncompressed size of a broadcast table, as a multiple of the broadcast threshold.
MAX_EXPANSION = 8
ROWS_PER_EXPANSION = 4096

# A file of up to this size may be one Parquet row group, which only a single task can read.
ROW_GROUP_BYTES = 128 * 2**20

_SCAN_NODES = {"LogicalRelation", "Project", "Filter", "Generate", "Union"}


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(rows: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out.

    Adaptive query execution sizes tasks by their input, which is misleading when the output is far larger.
    """
    return rows.repartition(shuffle_partitions(rows), *cols)


def repartition_if_small(rows: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition a small input before expensive per-row work. A large input already has enough splits."""
    if _estimate_size_in_bytes(rows) > ROW_GROUP_BYTES:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *cols)


def fits_broadcast(df: DataFrame) -> bool:
    """Check the table's size against ``spark.sql.autoBroadcastJoinThreshold``.

    Sizes come from compressed files and can understate a table badly, so unless it is tiny its rows are counted too.
    """
    size = _estimate_size_in_bytes(df)
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if size > threshold or size * MAX_EXPANSION**2 <= threshold:
        return size <= threshold
    return df.count() * df._jdf.schema().defaultSize() <= threshold * MAX_EXPANSION


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which uses file sizes and assumes the worst case for filters and joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_scan(plan) -> bool:
    """Return whether a logical plan only scans files, which is cheap to repeat and has a deterministic row order."""
    children = plan.children()
    return plan.nodeName() in _SCAN_NODES and all(
        _is_scan(children.apply(i)) for i in range(children.size())
    )


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` unless it is already a file scan, so that inspecting its keys avoids recomputation."""
    return (
        rows
        if _is_scan(rows._jdf.queryExecution().optimizedPlan())
        else materialize(rows, name)
    )


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The keys with a large share of a materialized table's rows, detected lazily and cached."""

    rows: DataFrame
    on: Sequence[str]

    @property
    def key(self) -> Column:
        return F.xxhash64(
            *[F.col(name).try_cast(self.rows.schema[name].dataType) for name in self.on]
        )

    @cached_property
    def salts(self) -> dict[int, int]:
        """The number of salt buckets per hot key hash. Candidates from a frequent-items sketch are counted exactly."""
        keys = self.rows.select(self.key.alias("key"))
        num_buckets = SALTS_PER_PARTITION * shuffle_partitions(self.rows)
        candidates = keys.freqItems(["key"], max(HOT_SHARE, 1 / num_buckets)).first()[0]
        if not candidates:
            return {}
        in_list = ", ".join(f"{candidate}L" for candidate in candidates)
        counts = dict(
            keys.groupBy(F.expr(f"IF(key IN ({in_list}), key, NULL) AS candidate"))
            .count()
            .collect()
        )
        bucket_size = sum(counts.values()) / num_buckets
        return {
            key: math.ceil(n / bucket_size)
            for key, n in counts.items()
            if key is not None and n > bucket_size
        }


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    even_keys: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise each hot key is salted in proportion to its
    share of the rows, and its lookup rows are replicated for every salt. ``hot`` supplies the hot keys from a
    materialized table upstream of ``rows``, and ``even_keys`` declares that there is no skew by construction. If
    neither is given, ``rows`` is materialized first (unless already a file scan), so that hot key detection
    doesn't recompute it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup can't be a {how} join: copies of unmatched table rows would show."
        )
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    if hot or even_keys:
        # Floating-point sums and collected arrays can change on task retry, so exclude them from the salt hash.
        stable_cols = [
            name
            for name, dtype in rows.dtypes
            if dtype not in ("double", "float") and "<" not in dtype
        ]
        salt_hash = F.hash(F.lit(0), *stable_cols)
    else:
        rows = stored(rows, "lookup")
        # A row's position in its file is as deterministic as its values, and it also spreads exact duplicates.
        hot, salt_hash = HotKeys(rows, on), F.hash(F.monotonically_increasing_id())
    if even_keys or not hot.salts:
        return rows.join(lookup_df.hint("merge"), list(on), how)

    salt_counts = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot.salts.items())})"
    )
    num_salts = F.coalesce(F.try_element_at(salt_counts, hot.key), F.lit(1))
    salted_df = rows.withColumn("_salt", F.pmod(salt_hash, num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def repeat_rows(
    rows: DataFrame, times: str, number: str, key: Sequence[str]
) -> DataFrame:
    """Repeat each row ``times`` times, with a zero-based index in ``number``. Large fan-outs are split across tasks."""
    chunk_starts = F.expr(
        f"explode(sequence(0L, greatest({times} - 1, 0), {ROWS_PER_EXPANSION}))"
    )
    indices = F.expr(
        f"explode(sequence(_start, least(_start + {ROWS_PER_EXPANSION}, {times}) - 1))"
    )
    chunks = repartition_evenly(
        rows.filter(f"{times} > 0").withColumn("_start", chunk_starts), *key, "_start"
    )
    return chunks.withColumn(number, indices).drop("_start")
