"""Read transactions as a stream and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.session import session_settings, shuffle_partitions
from starmart.sources import files
from starmart.sources.datasets import SCHEMAS
from starmart.sources.warehouse import WriteTransaction, Warehouse

# Keep unbounded streaming state on executor disks rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SMALL_STATE_PARTITIONS = 16


def stream_transactions(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream staged transactions from Parquet files arriving in a folder, oldest file first."""
    reader = files.stream_reader(spark, files_per_batch)
    return reader.schema(SCHEMAS["staged_transactions"]).parquet(folder)


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[WriteTransaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with a write transaction and each micro-batch.

    The batch ID is committed atomically with the tables. If the query stops after that but before
    Spark checkpoints the batch, the replayed batch is detected and skipped. The checkpoint is
    stored in the warehouse, so the two stay in sync.
    """
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().notes.get(last_batch_key, -1):
            # Stateful operators must still process a replayed batch to update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.change() as txn:
            process_batch(txn, batch_df)
            txn.notes[last_batch_key] = batch_id

    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in the block, unless a state store is already configured."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    return session_settings(
        spark, {key: _ROCKSDB_STATE_SETTINGS[key] for key in unset_keys}
    )


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap state partitions for queries started in the block, as each writes files every batch."""
    num_partitions = min(shuffle_partitions(spark), _SMALL_STATE_PARTITIONS)
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
