"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrank.functions.scaling import Bounds


def summarise(
    rows: DataFrame, keys: Sequence[Column | str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute each SQL aggregate, aliased to its keyword."""
    return rows.groupBy(*keys).agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Return a generator expression with one row per entry: its key in ``name_col``, its value in ``value_col``."""
    stack_args = [
        arg for key, column in columns.items() for arg in (F.lit(key), column)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(name_col, value_col)


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that predicate pushdown can't inline it into every filter."""
    return rows.withColumn(name, F.explode(F.array(value)))


def column_bounds(rows: DataFrame, columns: Sequence[str]) -> dict[str, Bounds]:
    """Compute the minimum and maximum of each column in one pass."""
    min_max = rows.selectExpr(
        *[f"array(min({name}), max({name})) AS {name}" for name in columns]
    ).first()
    return {name: Bounds(*min_max[name]) for name in columns}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
