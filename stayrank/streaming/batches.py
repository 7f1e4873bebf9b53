"""Write streaming micro-batches to tables using ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stayrank.sources.scratch import scratch_scope
from stayrank.sources.workspace import Workspace

FILES_PER_BATCH = 1000

# The booking streams keep every event ID in state, which outgrows Spark's default on-heap state store.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    follow: bool,
) -> None:
    """Call ``write_batch`` on each micro-batch until the input is exhausted, or indefinitely with ``follow``.

    Batch IDs start at 1, reserving 0 for a table's initial load. On restart, Spark replays the uncommitted
    batch with the same ID, so ``write_batch`` must be idempotent and read the table versions preceding
    that batch. State is stored in RocksDB unless the session configures a state store provider.
    """

    def process_batch(batch_df: DataFrame, spark_batch_id: int) -> None:
        batch_df.persist()
        try:
            with scratch_scope(workspace.spark):
                write_batch(batch_df, spark_batch_id + 1)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", workspace.path(f"{name}/checkpoint")
    )
    conf = workspace.spark.conf
    configured_provider = conf.get(_STATE_STORE_PROVIDER_KEY, None)
    conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    finally:
        if not configured_provider:
            conf.unset(_STATE_STORE_PROVIDER_KEY)
    query.awaitTermination()
