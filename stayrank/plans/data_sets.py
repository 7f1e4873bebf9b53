"""Helpers for the training and scoring data sets, which run through the same steps independently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.operators.frames import union_by_name
from stayrank.session import map_concurrently
from stayrank.sources.workspace import Workspace

TRAINING = "training"
SCORING = "scoring"
DATA_SETS = (TRAINING, SCORING)

DataSets = dict[str, DataFrame]


def split(df: DataFrame) -> DataSets:
    """Split a DataFrame by its ``data_set`` column."""
    return {
        name: df.filter(F.col("data_set") == name).drop("data_set")
        for name in DATA_SETS
    }


def union_data_sets(data_sets: DataSets) -> DataFrame:
    """Union the data sets into one DataFrame, with ``data_set`` as its first column."""
    return union_by_name(
        df.select(F.lit(name).alias("data_set"), "*") for name, df in data_sets.items()
    )


def read_data_sets(workspace: Workspace, table: str) -> DataSets:
    """Read a table that is stored separately for each data set."""
    return {name: workspace.read(f"{name}/{table}") for name in DATA_SETS}


def map_data_sets(spark: SparkSession, fn: Callable[[str], DataFrame]) -> DataSets:
    """Call ``fn`` concurrently with each data set name and return the results by name."""
    return dict(zip(DATA_SETS, map_concurrently(spark, fn, DATA_SETS)))
