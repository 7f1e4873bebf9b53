"""Versioned Parquet tables written in numbered batches, with one directory per batch.

A batch is committed once Spark writes its ``_SUCCESS`` marker. Writes are idempotent: reusing a batch ID
overwrites only that batch's directory, so a restarted job neither loses nor duplicates rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrank.sources.filesystem import list_directory, exists

_PREFIX = "batch="
_BUCKET_PREFIX = "bucket="


class AppendTable:
    """An append-only table. ``schema`` is optional once the table has a committed batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if schema else self._stored_schema()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_ids = [
            batch_id
            for batch_id in self._numbered(self.path, _PREFIX)
            if before is None or batch_id < before
        ]
        # Batches are written sequentially, so only the last one can be uncommitted.
        if batch_ids and not exists(
            self.spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version of the table, or the version preceding batch ``before``."""
        return self._scan(
            [self._folder(batch_id) for batch_id in self.batches(before)]
        ).drop("batch")

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as the given batch, defaulting to the next batch ID."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        self._store(df.to(self.schema), batch_id)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` as batch 0, unless it already has a committed batch."""
        if not self.batches():
            self.write(df, 0)

    def _stored_schema(self) -> StructType:
        batch_ids = self.batches()
        if not batch_ids:
            raise ValueError(f"There is no complete batch in {self.path}.")
        return self.spark.read.parquet(self._schema_folder(batch_ids[-1])).schema

    def _schema_folder(self, batch_id: int) -> str:
        return self._folder(batch_id)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id}"

    def _numbered(self, directory: str, prefix: str) -> list[int]:
        names = list_directory(self.spark, directory)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths)


class UpsertTable(AppendTable):
    """A table in which each batch replaces all existing rows with matching keys.

    A batch normally stores only the upserted rows, partitioned by hash bucket so that key lookups read only the
    relevant buckets. Every ``snapshot_every``-th batch writes a full snapshot of the buckets changed since the
    previous snapshot, which bounds the number of partitions to merge on read.
    """

    snapshot_every = 16
    buckets = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self, before: int | None = None) -> DataFrame:
        return self._read_buckets(set(range(self.buckets)), before)

    def read_matching(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows whose keys appear in ``df``, scanning only the buckets for those keys."""
        keys_df = df.select(*self.key).distinct()
        buckets = {
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        }
        return self._read_buckets(buckets, before).join(keys_df, self.key, "left_semi")

    def _read_buckets(self, buckets: set[int], before: int | None) -> DataFrame:
        """Merge each bucket's latest snapshot with the subsequent delta batches."""
        snapshot_ids, delta_ids = self._snapshots_and_recent(before)
        delta_partitions = [
            (batch_id, bucket)
            for batch_id in delta_ids
            for bucket in self._buckets_in(batch_id) & buckets
        ]
        latest_snapshots = {}
        for batch_id in reversed(snapshot_ids):
            if latest_snapshots.keys() < buckets:
                latest_snapshots = (
                    dict.fromkeys(self._buckets_in(batch_id) & buckets, batch_id)
                    | latest_snapshots
                )
        partitions = [
            *delta_partitions,
            *((batch_id, bucket) for bucket, batch_id in latest_snapshots.items()),
        ]
        df = self._scan(
            [
                f"{self._folder(batch_id)}/{_BUCKET_PREFIX}{bucket}"
                for batch_id, bucket in partitions
            ]
        ).drop("bucket")
        return (
            self._newest(df)
            if len(partitions) > len({bucket for _, bucket in partitions})
            else df.drop("batch")
        )

    def _store(self, df: DataFrame, batch_id: int) -> None:
        if not self.batches(batch_id):
            df.limit(0).write.mode("overwrite").parquet(self._schema_folder(batch_id))
        elif batch_id % self.snapshot_every == 0:
            changed_buckets = {
                bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
            }
            changed_buckets.update(
                *map(self._buckets_in, self._snapshots_and_recent(batch_id)[1])
            )
            existing_df = self._read_buckets(changed_buckets, batch_id).withColumn(
                "batch", F.lit(batch_id - 1)
            )
            df = self._newest(
                existing_df.unionByName(df.withColumn("batch", F.lit(batch_id)))
            )
        writer = (
            df.withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id), partitionBy="bucket"
        )

    def _schema_folder(self, batch_id: int) -> str:
        """Return the path of the empty table that stores the schema, since empty batches write no data files."""
        return f"{self.path}/columns"

    def _snapshots_and_recent(self, before: int | None) -> tuple[list[int], list[int]]:
        batch_ids = self.batches(before)
        snapshot_ids = [
            batch_id for batch_id in batch_ids if batch_id % self.snapshot_every == 0
        ]
        return snapshot_ids, [
            batch_id
            for batch_id in batch_ids
            if not snapshot_ids or batch_id > snapshot_ids[-1]
        ]

    def _buckets_in(self, batch_id: int) -> set[int]:
        return set(self._numbered(self._folder(batch_id), _BUCKET_PREFIX))

    def _bucket(self) -> Column:
        key_columns = [
            F.col(name).cast(self.schema[name].dataType) for name in self.key
        ]
        return F.pmod(F.xxhash64(*key_columns), F.lit(self.buckets))

    def _newest(self, df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return df.withColumn("age", batch_rank).filter("age = 1").drop("age", "batch")
