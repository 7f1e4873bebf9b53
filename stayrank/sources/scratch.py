"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayrank.sources.filesystem import resolve_hadoop_path

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayrank-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path below this application's folder in ``spark.checkpoint.dir``."""
    app_dir = f"stayrank-{spark.sparkContext.applicationId}"
    return f"{_get_scratch_root(spark).rstrip('/')}/{app_dir}/{name}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    name: str,
    read_schema: StructType | None = None,
    *,
    folders_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table, optionally partitioned by ``folders_by``, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics for downstream joins. The table is deleted on application exit at the latest.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, partitionBy=folders_by)
    _tables_in_scope.get([]).append(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(read_schema or df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside the block.

    DataFrames read these tables lazily, so write or consume results before leaving the block.
    """
    table_paths: list[str] = []
    token = _tables_in_scope.set(table_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in table_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
