"""The output directory where jobs write their results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrank.sources.scratch import scratch_path
from stayrank.sources.versioned import AppendTable, UpsertTable

_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


class Workspace:
    """Named tables under one output directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = output_dir or scratch_path(spark, "output")
        self._parquet_options: dict[str, str] = {}

    def without_statistics(self) -> "Workspace":
        """Return a copy that skips Parquet statistics, which only add overhead for tables that are read in full."""
        workspace = Workspace(self.spark, self.root)
        workspace._parquet_options = _NO_STATISTICS_OPTIONS
        return workspace

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace(
        self, rows: DataFrame, name: str, folders_by: str | None = None
    ) -> None:
        """Overwrite the named Parquet table with ``rows``.

        If ``folders_by`` is set, partition the output by that column. Rebalancing writes each small
        partition as a single file and splits large partitions across tasks.
        """
        if folders_by:
            rows = rows.hint("rebalance", folders_by)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.options(**self._parquet_options).parquet(
            self.path(name), partitionBy=folders_by
        )

    def write(
        self, rows: DataFrame, name: str, folders_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(rows, name, folders_by)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def upsert_table(self, name: str, schema: str, key: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, self.path(name), key, schema)
