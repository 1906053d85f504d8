"""Streaming jobs that deduplicate transactions and track their latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, isnull
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.change_log import ChangeLog
from starmart.operators.versions import get_latest_per_key
from starmart.retail import TRANSACTION_COLUMNS, VERSION_ORDER
from starmart.sources.warehouse import WriteTransaction, Warehouse
from starmart.streaming.batches import use_rocksdb_state_store, publish_batches

DEDUPLICATED = "deduplicated_transactions"
LATEST_TRANSACTIONS = ChangeLog("latest_transaction_changes", ("transaction_id",))


def start_deduplication(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each transaction version to DEDUPLICATED once, however late its duplicates arrive.

    Rows without a transaction ID cannot be deduplicated, so they all pass through. `dropDuplicates`
    would keep an arbitrary duplicate within a batch. The aggregation keeps the earliest, and tracks
    the min and max batch time to detect versions first seen in the current batch.
    """
    versions_df = (
        transactions.dropna(subset="transaction_id")
        .withColumn("batch_time", current_timestamp())
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(
            F.min("received_at").alias("received_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    without_id_df = transactions.filter(isnull("transaction_id"))
    deduplicated_df = (
        versions_df.filter("is_new").drop("is_new").unionByName(without_id_df)
    )

    def append_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        txn.append(DEDUPLICATED, batch_df)

    with use_rocksdb_state_store(transactions.sparkSession):
        return publish_batches(
            deduplicated_df, warehouse, DEDUPLICATED, append_batch, interval, "update"
        )


def start_latest_transactions(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each transaction's latest version and row count into LATEST_TRANSACTIONS.

    Stored and incoming versions are ranked by the same ordering in Spark's state store, so an older
    one never overwrites a newer one. A batch reads and writes only the transactions it contains.
    """
    with_id_df = transactions.dropna(subset="transaction_id")
    latest_df = get_latest_per_key(
        with_id_df, ["transaction_id"], VERSION_ORDER, count("*").alias("row_count")
    )
    updates_df = latest_df.select(*TRANSACTION_COLUMNS, "received_at", "row_count")
    change_log = LATEST_TRANSACTIONS
    with use_rocksdb_state_store(transactions.sparkSession):
        return publish_batches(
            updates_df,
            warehouse,
            change_log.table,
            change_log.upsert,
            interval,
            "update",
        )
