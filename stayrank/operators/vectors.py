"""Conversions between sparse rows and long-format features, LIBSVM text and Spark ML vectors.

A sparse row has ascending, 1-based ``feature_indexes`` and a ``feature_values`` array of the same length.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stayrank.functions.text import (
    are_valid_tokens,
    parse_libsvm_tokens,
    parse_libsvm_vector,
)
from stayrank.operators.frames import summarise, with_column_no_pushdown
from stayrank.sources.scratch import materialize

SPARSE_COLUMNS = ["feature_indexes", "feature_values"]

# An Arrow batch with this many indexes and values stays under Spark's default limit of 64 MB.
MAX_ENTRIES_PER_BATCH = 5_000_000

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED = 2**31 - 1


@contextmanager
def batches_by_row_count(spark: SparkSession, vector_size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, provided ``vector_size`` keeps them small enough.

    Spark otherwise recomputes the batch size after every row, which costs more than copying the row. A byte limit
    set explicitly on the session is left unchanged.
    """
    max_entries = int(spark.conf.get(_BATCH_ROWS)) * vector_size
    if (
        spark.conf.get(_BATCH_BYTES, None)
        or not 0 < max_entries <= MAX_ENTRIES_PER_BATCH
    ):
        yield
        return
    spark.conf.set(_BATCH_BYTES, _UNLIMITED)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES)


def build_sparse_rows(
    encoded: DataFrame, key_cols: Sequence[str], id_lookup: DataFrame | None = None
) -> DataFrame:
    """Aggregate each example's indexed features into a sparse row.

    Entries are deduplicated, so the feature dictionary bounds the row size. Each batch is aggregated map-side, so
    only partial rows are shuffled and sorted. ``id_lookup`` maps each key to a unique id and is joined within that
    same shuffle. The functions that run in tasks are nested so that the executors don't need this library installed.
    """
    key_cols = list(key_cols)
    entries = encoded.selectExpr(
        *key_cols, "int(feature_index) AS index", "double(feature_value) AS value"
    )
    sparse_schema = StructType.fromDDL(
        "feature_indexes array<int>, feature_values array<double>"
    )

    def aggregate_entries(
        keys: pa.RecordBatch,
        key_positions: pa.Array,
        indexes: pa.Array,
        values: pa.Array,
    ) -> pa.RecordBatch:
        """Build a sparse row per distinct key, in first-seen order. ``key_positions`` maps entries to ``keys`` rows."""
        group_ids = np.zeros(len(keys), np.int64)
        for column in keys.columns:
            codes = np.asarray(
                pc.dictionary_encode(column, null_encoding="encode").indices
            )
            group_ids = np.asarray(
                pc.dictionary_encode(group_ids * len(keys) + codes).indices, np.int64
            )
        first_positions = np.flatnonzero(
            np.diff(np.maximum.accumulate(group_ids), prepend=-1)
        )
        entry_groups, indexes, values = (
            group_ids[np.asarray(key_positions)],
            np.asarray(indexes),
            np.asarray(values),
        )
        sort_keys = (entry_groups << 32) + indexes
        order = np.argsort(sort_keys, kind="stable")
        if not np.diff(sort_keys[order]).all():
            value_ranks = np.unique(values, return_inverse=True)[1]
            order = np.lexsort([value_ranks, sort_keys])
            order = order[
                np.r_[
                    True,
                    (np.diff(sort_keys[order]) != 0)
                    | (np.diff(value_ranks[order]) != 0),
                ]
            ]
        offsets = np.r_[
            0,
            np.cumsum(np.bincount(entry_groups[order], minlength=len(first_positions))),
        ]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, flat[order]) for flat in (indexes, values)
        ]
        return pa.record_batch(
            [*keys.take(first_positions).columns, *list_arrays],
            [*keys.schema.names, *sparse_schema.names],
        )

    def build_partial_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1]).fill_null(True)
                for name in key_cols
            ]
            is_run_start = np.r_[
                True, np.any(list(map(np.asarray, key_changes)), axis=0)
            ]
            non_null = (
                batch.select(["index", "value"])
                .append_column("run", np.cumsum(is_run_start) - 1)
                .drop_null()
            )
            yield aggregate_entries(
                batch.select(key_cols).filter(is_run_start),
                non_null["run"],
                non_null["index"],
                non_null["value"],
            )

    def merge_partial_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carry over the last row of each batch, since its key may continue in the next batch.
        carryover = []
        for batch in batches:
            partial_rows = pa.concat_batches(
                [*(row.cast(batch.schema) for row in carryover), batch]
            )
            indexes = partial_rows["feature_indexes"]
            values = partial_rows["feature_values"]
            keys = partial_rows.drop_columns(sparse_schema.names)
            merged = aggregate_entries(
                keys,
                pc.list_parent_indices(indexes),
                indexes.flatten(),
                values.flatten(),
            )
            yield merged[:-1]
            carryover = [merged[-1:]]
        yield from carryover

    shuffled = entries.mapInArrow(
        build_partial_rows,
        StructType([*entries.select(*key_cols).schema, *sparse_schema]),
    ).repartition(*key_cols)
    if id_lookup is not None:
        shuffled = shuffled.join(id_lookup.hint("shuffle_hash"), key_cols)
    # Sorting by a single id is much faster than sorting by a composite key.
    sort_cols = key_cols if id_lookup is None else id_lookup.drop(*key_cols).columns
    sorted_df = shuffled.sortWithinPartitions(*sort_cols).select(
        *shuffled.drop(*SPARSE_COLUMNS).columns, *SPARSE_COLUMNS
    )
    return sorted_df.mapInArrow(merge_partial_rows, sorted_df.schema).select(
        *shuffled.columns
    )


def explode_features(df: DataFrame) -> DataFrame:
    """Explode to one row per ``feature_index`` and ``feature_value``; an empty sparse row yields one with nulls."""
    entries = F.inline_outer(F.arrays_zip(*SPARSE_COLUMNS)).alias(
        "feature_index", "feature_value"
    )
    return df.select("*", entries).drop(*SPARSE_COLUMNS)


def truncate_features(df: DataFrame, max_index: int) -> DataFrame:
    """Drop features with an index above ``max_index``, which are unknown to a model of that size."""
    truncated = df.withColumn(
        "feature_indexes",
        F.expr(f"filter(feature_indexes, index -> index <= {max_index})"),
    )
    return truncated.withColumn(
        "feature_values", F.expr("slice(feature_values, 1, size(feature_indexes))")
    )


def with_dense_array(df: DataFrame, size: int) -> DataFrame:
    """Replace the sparse columns with ``features``, a zero-filled dense array of length ``size``."""
    lookup = with_column_no_pushdown(df, "by_index", F.map_from_arrays(*SPARSE_COLUMNS))
    dense_sql = f"transform(array_repeat(0D, {size}), (zero, i) -> coalesce(try_element_at(by_index, i + 1), zero))"
    return lookup.withColumn("features", F.expr(dense_sql)).drop(
        "by_index", *SPARSE_COLUMNS
    )


def with_ml_vector(df: DataFrame, size: int) -> DataFrame:
    """Replace the sparse columns with ``features``, a sparse Spark ML vector of length ``size`` without zeros.

    No SQL function builds such a vector, but Parquet stores one as a plain struct. Writing that struct and
    reading it back as a vector avoids Python serialization and materializes the rows for repeated passes.
    """
    # Filtering is slow, and most rows have no entries to drop.
    can_skip_filter = f"NOT array_contains(feature_values, 0D) AND array_max(feature_indexes) <= {size}"
    entry_predicate = f"e -> e.feature_values <> 0 AND e.feature_indexes <= {size}"
    entries = f"filter(arrays_zip(feature_indexes, feature_values), {entry_predicate})"
    indexes, values = (
        f"IF({can_skip_filter}, {name}, {entries}.{name})" for name in SPARSE_COLUMNS
    )
    struct_sql = f"struct(0Y AS type, {size} AS size, transform({indexes}, i -> i - 1) AS indices, {values} AS values)"
    passthrough_schema = df.drop(*SPARSE_COLUMNS).schema
    structs = df.selectExpr(*passthrough_schema.names, f"{struct_sql} AS features")
    return materialize(
        structs,
        "vectors",
        StructType([*passthrough_schema, StructField("features", VectorUDT())]),
    )


def _parse_row_ids(lines: DataFrame) -> DataFrame:
    """Split each ``line_text`` into its leading ``row_id`` and its ``libsvm_features``.

    Blank lines and comments are skipped. An id may end in ".0", since LIBSVM writers format numbers that way.
    Lines that don't start with a valid id get a null id.
    """
    data_lines = lines.selectExpr("trim(line_text) AS text").filter(
        "text <> '' AND NOT startswith(text, '#')"
    )
    return data_lines.withColumn("head", F.substring_index("text", " ", 1)).select(
        F.regexp_extract("head", r"\A(-?[0-9]++)(?:\.0++)?\z", 1)
        .try_cast("bigint")
        .alias("row_id"),
        F.expr("substring(text, length(head) + 1) AS libsvm_features"),
    )


def group_lines_by_row_id(
    lines: DataFrame, parse_fn: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Group lines by their leading ``row_id``, returning ``line_count`` and, if that is 1, ``libsvm_features``.

    ``parse_fn`` is an optional row-wise transform that replaces the feature text with other columns before the shuffle.
    """
    keyed_lines = parse_fn(_parse_row_ids(lines)) if parse_fn else _parse_row_ids(lines)
    aggregations = {
        name: f"IF(count(*) = 1, first({name}), NULL)"
        for name in keyed_lines.drop("row_id").columns
    }
    return summarise(keyed_lines, ["row_id"], line_count="count(*)", **aggregations)


def with_line_vectors(
    examples: DataFrame,
    lines: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each example to its line's sparse vector, dropping examples whose line is missing, duplicated or invalid.

    ``score_fn`` optionally replaces each vector with its score map-side, so that only the scores are shuffled.
    """

    def parse_and_score(keyed_lines: DataFrame) -> DataFrame:
        parsed = parse_libsvm(keyed_lines, in_batches=True).select(
            "row_id", "is_valid", *SPARSE_COLUMNS
        )
        return score_fn(parsed) if score_fn else parsed

    valid_lines = (
        group_lines_by_row_id(lines, parse_and_score)
        .filter("line_count = 1 AND is_valid")
        .drop("line_count", "is_valid")
    )
    return examples.join(valid_lines, "row_id").select(
        *examples.columns, *valid_lines.drop("row_id").columns
    )


def compare_with_lines(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile sparse rows with LIBSVM lines, returning a ``status`` for each ``row_id`` on either side.

    Number formatting and zero values are ignored.
    """
    expected = df.selectExpr(
        "row_id",
        "true AS is_example",
        "filter(feature_indexes, (index, i) -> feature_values[i] <> 0) AS expected_indexes",
        "array_remove(feature_values, 0D) AS expected_values",
    )
    return parse_libsvm(
        expected.join(group_lines_by_row_id(lines), "row_id", "full")
    ).selectExpr(
        "row_id",
        "coalesce(line_count, 0) AS line_count",
        "IF(is_example, last_index, NULL) AS last_index",
        """CASE WHEN is_example IS NULL THEN 'stray' WHEN line_count IS NULL THEN 'missing'
                WHEN line_count > 1 THEN 'repeated' WHEN NOT is_valid THEN 'unreadable'
                WHEN feature_indexes = expected_indexes AND feature_values = expected_values THEN 'ok'
                ELSE 'different' END AS status""",
    )


def parse_libsvm(df: DataFrame, *, in_batches: bool = False) -> DataFrame:
    """Parse ``libsvm_features`` into a sparse row without zeros, adding ``is_valid`` and ``last_index``.

    ``last_index`` is the highest index in the text, even if its value is zero. Invalid rows get nulls. ``in_batches``
    gives the same result at a lower cost per line but starts Python workers, so it suits jobs that already need them.
    """
    if in_batches:
        parsed = with_column_no_pushdown(
            df, "parsed", parse_libsvm_vector(F.col("libsvm_features"))
        )
        return parsed.selectExpr(
            *df.columns, "parsed.last_index IS NOT NULL AS is_valid", "parsed.*"
        )
    tokenised = with_column_no_pushdown(
        df, "tokens", parse_libsvm_tokens(F.col("libsvm_features"))
    )
    return tokenised.withColumn(
        "is_valid", are_valid_tokens(F.col("tokens"))
    ).selectExpr(
        *df.columns,
        "is_valid",
        "IF(is_valid, array_max(tokens.indexes), NULL) AS last_index",
        "IF(is_valid, filter(tokens.indexes, (index, i) -> tokens.values[i] <> 0), NULL) AS feature_indexes",
        "IF(is_valid, array_remove(tokens.values, 0D), NULL) AS feature_values",
    )
