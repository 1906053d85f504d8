"""Streaming jobs that load files into staging and transactions into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.incremental import split_loadable
from starmart.plans.staging import REJECTS, append_lines, staging_schema
from starmart.plans.star_build import append_to_star
from starmart.retail import QUARANTINE, STAGING, WIDE_LAYOUT, WIDE_STAR
from starmart.session import run_in_parallel
from starmart.sources.positional_csv import rejected_lines
from starmart.sources.text_files import stream_lines
from starmart.sources.warehouse import WriteTransaction, Warehouse
from starmart.specs import Layout
from starmart.streaming.batches import publish_batches


def start_feed_ingest(
    folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = 1000,
    layout: Layout = WIDE_LAYOUT,
) -> StreamingQuery:
    """Watch a folder and stage each positional CSV file once, writing invalid lines to REJECTS."""

    def stage_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        txn.append(REJECTS, rejected_lines(append_lines(txn, batch_df, layout)))

    if STAGING not in warehouse.snapshot():
        with warehouse.change() as setup_txn:
            setup_txn.create(STAGING, staging_schema(layout))
    lines_df = stream_lines(warehouse.spark, folder, files_per_batch)
    return publish_batches(lines_df, warehouse, "feed_ingest", stage_batch, interval)


def start_star_load(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Insert new dimension members, then one fact per valid row, and quarantine invalid rows.

    A batch's members and facts are committed atomically, and assigned surrogate keys never change.
    """

    def load_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        valid_df, rejected_df = split_loadable(batch_df, require_id=False)
        run_in_parallel(
            txn.spark,
            lambda: append_to_star(txn, valid_df, WIDE_STAR),
            lambda: txn.append(QUARANTINE, rejected_df),
        )

    return publish_batches(transactions, warehouse, "star_load", load_batch, interval)
