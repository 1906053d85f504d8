"""Tests that streaming output is consistent across restarts, crashes and late-arriving data."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from operator import methodcaller
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from starmart.plans.staging import REJECTS
from starmart.plans.star_build import enrich_facts, verify_keys
from starmart.retail import FACT, QUARANTINE, STAGING, WIDE_STAR
from starmart.session import session_settings
from starmart.sources import files
from starmart.streaming import customers, loads, metrics, transactions
from starmart.streaming.batches import stream_transactions
from starmart.streaming.customers import VISITS
from starmart.streaming.metrics import DAILY_REVENUE
from starmart.streaming.transactions import DEDUPLICATED, LATEST_TRANSACTIONS
from tests.support import (
    CSV_HEADER,
    create_arrow_table,
    to_multiset,
    create_df,
    job_name,
    make_staged_row,
    create_staged_df,
    collect_tuples,
    write_files,
)


def timestamp_at(minutes):
    return datetime(2024, 3, 1, 12) + timedelta(minutes=minutes)


def backdate_file_one_year(path):
    os.utime(path, (os.stat(path).st_mtime - timedelta(days=365).total_seconds(),) * 2)


def read_all_written_rows(warehouse):
    """Return the total row count of the warehouse's Parquet files, including superseded ones."""
    part_files = Path(warehouse.root.removeprefix("file:")).rglob("part-*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in part_files)


def start_monitor(stream, warehouse):
    dimension_df = create_staged_df(stream.sparkSession, make_staged_row())
    return metrics.start_load_monitor(stream, warehouse, dimension_df, dimension_df)


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a query runner that can crash just before or after a batch commit, then restart."""

    def run(start, crash):
        original_create_text = files.create_text

        def simulate_crash(*args):
            if crash == "after":
                original_create_text(*args)
            raise OSError("made-up crash")

        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(files, "create_text", simulate_crash)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start().awaitTermination()
        start().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, warehouse, tmp_path, crash_and_restart):
    """Return a function that writes rows as one micro-batch and restarts a query to process it."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def run(start, *rows, crash=None, backdate=False):
        path = landing_dir / f"{next(file_ids)}.parquet"
        pq.write_table(create_arrow_table("staged_transactions", rows), path)
        if backdate:
            backdate_file_one_year(path)
        crash_and_restart(
            lambda: start(stream_transactions(spark, str(landing_dir)), warehouse),
            crash,
        )

    return run


def test_files_are_ingested_exactly_once_regardless_of_age(
    warehouse, tmp_path, crash_and_restart
):
    content = f"{CSV_HEADER}\nt1,2025-01-02,A,Male,30,Toys,1,2.00,2.00\n"
    landing_dir = write_files(tmp_path / "landing", {"first.csv": content})
    start = partial(loads.start_feed_ingest, landing_dir, warehouse)
    crash_and_restart(start, None)
    for crash in ("before", "after"):
        write_files(landing_dir, {f"{crash}.csv": content})
        backdate_file_one_year(f"{landing_dir}/{crash}.csv")
        crash_and_restart(start, crash)
    for table in (STAGING, REJECTS):
        file_names = sorted(row.file_name for row in warehouse.table(table).collect())
        assert file_names == ["after.csv", "before.csv", "first.csv"]


def test_running_stream_ingests_new_files(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = loads.start_feed_ingest(
        str(landing_dir), warehouse, interval="100 milliseconds"
    )
    try:
        assert warehouse.table(STAGING).isEmpty()
        write_files(tmp_path, {"late.csv": "t1,2025-01-02\n"})
        (tmp_path / "late.csv").rename(landing_dir / "late.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table(STAGING).count() == 1


def test_streaming_star_load_preserves_surrogate_keys(warehouse, deliver):
    deliver(
        loads.start_star_load,
        make_staged_row(customer_id="B"),
        make_staged_row(customer_id=None),
        crash="before",
    )
    initial_customers = to_multiset(warehouse.table("dim_customer"))
    deliver(
        loads.start_star_load,
        make_staged_row(age=None),
        make_staged_row(customer_id="B"),
        crash="after",
    )
    snapshot = warehouse.snapshot()
    assert initial_customers < to_multiset(snapshot.table("dim_customer"))
    facts_df = enrich_facts(snapshot, snapshot.table(FACT))
    assert to_multiset(facts_df.select("customer_id", "age")) == {
        ("B", 30): 2,
        ("A", None): 1,
    }
    row_counts = [
        snapshot.table(name).count() for name in (*WIDE_STAR.tables, QUARANTINE)
    ]
    assert row_counts == [2, 1, 1, 3, 1]
    verify_keys(snapshot, WIDE_STAR)


def test_deduplication_keeps_amended_rows_and_null_ids(warehouse, deliver):
    start = transactions.start_deduplication
    null_id_row = make_staged_row(transaction_id=None)
    deliver(
        start,
        make_staged_row(age=None, received_at=timestamp_at(5)),
        make_staged_row(age=None),
        null_id_row,
        crash="after",
    )
    late_ts = timestamp_at(10**6)
    duplicate_row = make_staged_row(age=None, received_at=late_ts)
    amended_row = make_staged_row(received_at=late_ts)
    deliver(start, duplicate_row, amended_row, null_id_row, crash="before")
    deduplicated_df = warehouse.table(DEDUPLICATED)
    result_df = deduplicated_df.select("transaction_id", "age", "received_at")
    assert to_multiset(result_df) == {
        ("t1", None, timestamp_at(0)): 1,
        ("t1", 30, late_ts): 1,
        (None, 30, timestamp_at(0)): 2,
    }


def test_older_version_does_not_overwrite_newer_version(warehouse, deliver):
    start = transactions.start_latest_transactions
    deliver(
        start,
        make_staged_row(quantity=2, received_at=timestamp_at(9)),
        make_staged_row(transaction_id="t2", quantity=None),
    )
    deliver(
        start,
        make_staged_row(quantity=3),
        make_staged_row(transaction_id="t2", quantity=-1),
        crash="after",
    )
    latest_df = LATEST_TRANSACTIONS.read(warehouse.snapshot())
    result_df = latest_df.select("transaction_id", "quantity", "row_count")
    assert sorted(collect_tuples(result_df)) == [("t1", 2, 2), ("t2", -1, 2)]


def test_late_revenue_is_aggregated_separately(warehouse, deliver):
    deliver(
        metrics.start_daily_revenue,
        make_staged_row(),
        make_staged_row(total_amount=None),
        crash="after",
    )
    initial_totals = collect_tuples(warehouse.table(DAILY_REVENUE))
    assert initial_totals == [(date(2024, 3, 1), "Books", 2, 10, 0, 0)]
    on_time_ts = datetime(2024, 3, 8, 23, 59)
    late_ts = datetime(2024, 3, 9)
    deliver(
        metrics.start_daily_revenue,
        make_staged_row(received_at=on_time_ts),
        make_staged_row(received_at=late_ts),
    )
    assert collect_tuples(warehouse.table(DAILY_REVENUE))[0][2:] == (3, 20, 1, 10)


def test_load_monitor_merges_hourly_window_across_batches(spark, warehouse, deliver):
    start = partial(
        metrics.start_load_monitor,
        customers=create_df(
            spark, "stored_dim_customer", [(1, "A", None, 1), (2, "A", None, 2)]
        ),
        products=create_df(spark, "stored_dim_product", [(1, "Books"), (2, None)]),
    )
    deliver(
        start,
        make_staged_row(),
        make_staged_row(customer_id="a", product_category=None),
    )
    deliver(
        start,
        make_staged_row(transaction_date="", received_at=timestamp_at(59)),
        crash="after",
    )
    assert collect_tuples(warehouse.table(metrics.LOAD_MONITOR)) == [
        (timestamp_at(0), 3, 0, 1, 1, 1, 0)
    ]


def test_second_member_timestamp_is_correct_with_out_of_order_rows(warehouse, deliver):
    start = customers.start_customer_state
    other_customer_row = make_staged_row(customer_id="B")
    deliver(
        start,
        make_staged_row(received_at=timestamp_at(50)),
        make_staged_row(age=None, received_at=timestamp_at(20)),
        other_customer_row,
    )
    deliver(
        start,
        make_staged_row(received_at=timestamp_at(10)),
        make_staged_row(age=None, received_at=timestamp_at(30)),
        crash="after",
    )
    assert sorted(collect_tuples(customers.customer_state(warehouse.snapshot()))) == [
        ("A", 4, Decimal(40), timestamp_at(50), 2, timestamp_at(20)),
        ("B", 1, Decimal(10), timestamp_at(0), 1, None),
    ]


def test_visit_sessions_span_batches_and_merge_on_late_row(warehouse, deliver):
    def ingest_and_get_visits(*minutes, crash=None):
        rows = (make_staged_row(received_at=timestamp_at(minute)) for minute in minutes)
        deliver(customers.start_customer_visits, *rows, crash=crash)
        return sorted(row[1:4] for row in collect_tuples(warehouse.table(VISITS)))

    first_visit = (timestamp_at(-900), timestamp_at(-900), 1)
    assert ingest_and_get_visits(-900, 0, 30) == [
        first_visit,
        (timestamp_at(0), timestamp_at(30), 2),
    ]
    updated_visits = ingest_and_get_visits(60, 90.001, crash="after")
    assert updated_visits == [
        first_visit,
        (timestamp_at(0), timestamp_at(60), 3),
        (timestamp_at(90.001), timestamp_at(90.001), 1),
    ]
    assert ingest_and_get_visits() == updated_visits
    assert ingest_and_get_visits(70) == [
        first_visit,
        (timestamp_at(0), timestamp_at(90.001), 5),
    ]


@pytest.mark.parametrize(
    ("start", "read", "rows"),
    [
        (loads.start_star_load, methodcaller("table", FACT), "count(*)"),
        (
            transactions.start_deduplication,
            methodcaller("table", DEDUPLICATED),
            "count(*)",
        ),
        (
            transactions.start_latest_transactions,
            LATEST_TRANSACTIONS.read,
            "sum(row_count)",
        ),
        (
            metrics.start_daily_revenue,
            methodcaller("table", DAILY_REVENUE),
            "sum(on_time_rows)",
        ),
        (start_monitor, methodcaller("table", metrics.LOAD_MONITOR), "sum(row_count)"),
        (customers.start_customer_state, customers.customer_state, "sum(row_count)"),
        (
            customers.start_customer_visits,
            methodcaller("table", VISITS),
            "sum(row_count)",
        ),
    ],
    ids=job_name,
)
def test_backdated_file_is_processed_exactly_once(
    warehouse, deliver, start, read, rows
):
    deliver(start, make_staged_row())
    deliver(start, make_staged_row(transaction_id="old"), backdate=True)
    assert collect_tuples(read(warehouse.snapshot()).selectExpr(rows)) == [(2,)]


@pytest.mark.parametrize(
    "start",
    [
        transactions.start_latest_transactions,
        customers.start_customer_state,
        loads.start_star_load,
    ],
    ids=job_name,
)
def test_small_batch_has_low_write_amplification(spark, warehouse, tmp_path, start):
    def ingest_batch(ids_df):
        id_cols = {
            name: col("id").cast("string") for name in ("transaction_id", "customer_id")
        }
        batch_df = (
            ids_df.crossJoin(create_staged_df(spark, make_staged_row()))
            .withColumns(id_cols)
            .drop("id")
        )
        batch_df.write.parquet(str(tmp_path / "landing"), mode="append")
        start(
            stream_transactions(spark, str(tmp_path / "landing")), warehouse
        ).awaitTermination()
        return read_all_written_rows(warehouse)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        initial_rows_written = ingest_batch(spark.range(240_000))
        assert ingest_batch(spark.range(0, 480_000, 480)) - initial_rows_written <= 1500
    if start is loads.start_star_load:
        for table, row_count in ((FACT, 241_000), ("dim_customer", 240_500)):
            df = warehouse.table(table)
            assert collect_tuples(df.agg(count_distinct(df[0]), F.max(df[0]))) == [
                (row_count, row_count)
            ]
