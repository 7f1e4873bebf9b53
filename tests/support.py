"""Helpers for writing small input tables and comparing results."""

import math
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def write_table(data_dir, table, rows, files=1):
    """Append ``rows`` to an input table, round-robin across new Parquet files. Return ``data_dir`` as a string."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    n_existing_files = len(list(table_dir.iterdir()))
    for part in range(files):
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows[part::files]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part-{n_existing_files + part}.parquet",
        )
    return str(data_dir)


def _run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def query_rows(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows."""
    return _run_sql(data_dir, sql)[1]


def _is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    approx_columns = {
        index
        for row in actual
        for index, value in enumerate(row)
        if isinstance(value, (float, list))
    }

    def sort_key(row):
        return [
            repr(value)
            for index, value in enumerate(row)
            if index not in approx_columns
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(actual_df, data_dir, sql):
    columns, expected = _run_sql(data_dir, sql)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def grouped(rows, *columns):
    """Group rows into lists by ``columns``. Keys are scalars for a single column and tuples otherwise."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return dict(groups)


def get_file_mtimes(directory):
    """Return the modification time of every file under ``directory``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def to_dense_matrix(rows, indexes):
    """Build a dense matrix over ``indexes`` from rows with sparse indexes in ``row[4]`` and values in ``row[5]``."""
    sparse_rows = (dict(zip(row[4], row[5])) for row in rows)
    return np.array(
        [[values.get(index, 0.0) for index in indexes] for values in sparse_rows]
    )


def reference_fm_margins(features, intercept, weights, factors):
    """Compute factorization machine margins by explicitly summing the pairwise interactions."""
    interaction_weights = np.triu(factors @ factors.T, 1)
    return (
        intercept
        + features @ weights
        + ((features @ interaction_weights) * features).sum(axis=1)
    )
