"""Streaming jobs for per-customer running totals and visit sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    make_dt_interval,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import wall_clock_seconds
from starmart.functions.measures import total
from starmart.operators.change_log import ChangeLog
from starmart.retail import CUSTOMER
from starmart.sources.warehouse import WriteTransaction, Snapshot, Warehouse
from starmart.streaming.batches import use_rocksdb_state_store, publish_batches

MEMBER_TOTALS = ChangeLog("customer_total_changes", tuple(CUSTOMER.columns))
VISITS = "customer_visits"


def start_customer_state(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain running totals in Spark's state store and upsert those changed by each batch.

    Totals are grouped by customer dimension member, which makes the result independent of arrival
    order. Read them with `customer_state`.
    """
    by_member = transactions.dropna(subset="customer_id").groupBy(CUSTOMER.columns)
    updates_df = by_member.agg(
        count("*").alias("row_count"),
        total("total_amount").alias("revenue"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    change_log = MEMBER_TOTALS
    with use_rocksdb_state_store(transactions.sparkSession):
        return publish_batches(
            updates_df,
            warehouse,
            change_log.table,
            change_log.upsert,
            interval,
            "update",
        )


def customer_state(snapshot: Snapshot) -> DataFrame:
    """Return each customer's totals and the time their second dimension member appeared.

    From fanout_at onward, join fan-out in the standard build would duplicate that customer's sales.
    """
    member_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("first_received")
    )
    return (
        MEMBER_TOTALS.read(snapshot)
        .withColumn("place", member_rank)
        .groupBy("customer_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            total("revenue").alias("revenue"),
            F.max("last_received").alias("last_received"),
            count("*").alias("members"),
            F.min(when(col("place") == 2, col("first_received"))).alias("fanout_at"),
        )
    )


def start_customer_visits(
    transactions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each customer's rows into VISITS, splitting on gaps longer than `gap_minutes`.

    Open visits are included, and are extended or merged as rows arrive in any order. Spark's
    session window would withhold them, and send all rows of the walk-in account to one task. Here
    rows are pre-aggregated into time buckets as long as the gap, which cannot span two visits.
    """
    gap = make_dt_interval(mins=lit(gap_minutes))
    events_df = transactions.dropna(subset="customer_id").select(
        "customer_id",
        floor(wall_clock_seconds(col("received_at")) / (60 * gap_minutes)).alias(
            "slot"
        ),
        col("received_at").alias("visit_start"),
        col("received_at").alias("visit_end"),
        lit(1).alias("row_count"),
        col("total_amount").alias("revenue"),
    )

    def merge_visits(txn: WriteTransaction, batch_df: DataFrame) -> None:
        buckets_df = _aggregate_intervals(batch_df, "slot")
        if VISITS not in txn:
            txn.append(VISITS, _merge_intervals(buckets_df, gap))
            return
        # A literal cutoff can be pushed down, letting Parquet skip files that hold only old visits.
        cutoff = batch_df.agg((F.min("visit_start") - gap).cast("string")).first()[0]
        is_merge_candidate = col("visit_end") >= lit(cutoff).cast("timestamp_ntz")
        existing_df = txn.take_out(
            VISITS, txn.with_source_file(VISITS).filter(is_merge_candidate)
        )
        merged_df = _merge_intervals(
            existing_df.filter(is_merge_candidate).unionByName(buckets_df), gap
        )
        txn.append(
            VISITS, existing_df.filter(~is_merge_candidate).unionByName(merged_df)
        )

    return publish_batches(events_df, warehouse, VISITS, merge_visits, interval)


def _aggregate_intervals(intervals_df: DataFrame, group_col: str) -> DataFrame:
    totals_df = intervals_df.groupBy("customer_id", group_col).agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("row_count").alias("row_count"),
        total("revenue").alias("revenue"),
    )
    return totals_df.drop(group_col)


def _merge_intervals(intervals_df: DataFrame, gap: Column) -> DataFrame:
    """Merge each customer's intervals that overlap or lie within `gap` of each other."""
    running_window = Window.partitionBy("customer_id").orderBy("visit_start")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    session_expiry = F.max("visit_end").over(preceding_window) + gap
    flagged_df = intervals_df.withColumn(
        "after_pause", col("visit_start") > session_expiry
    )
    numbered_df = flagged_df.withColumn(
        "visit_no", count_if("after_pause").over(running_window)
    )
    return _aggregate_intervals(numbered_df, "visit_no")
