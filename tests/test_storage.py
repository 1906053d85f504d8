"""Tests for the warehouse, shared scratch storage, catalog, CSV directories and JDBC databases."""

from contextlib import ExitStack
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql.functions import lit

from starmart.errors import ConcurrentChange, StarmartError, TableExists, TableNotFound
from starmart.operators.change_log import ChangeLog
from starmart.operators.versions import append_new_rows
from starmart.retail import WIDE_LAYOUT
from starmart.session import session_settings
from starmart.sources import scratch
from starmart.sources.csv_folder import read_csv, write_csv
from starmart.sources.jdbc import Database
from starmart.sources.warehouse import Warehouse
from tests.support import to_multiset, make_staged_row, create_staged_df, collect_tuples


def test_table_create_append_by_name_and_drop(spark, warehouse):
    with warehouse.change() as txn:
        txn.drop("never_there")
        txn.create("prices", "item bigint, price decimal(4,2), note string")
        assert txn.table("prices").count() == 0
        with pytest.raises(TableExists):
            txn.create("prices", "item bigint")
        txn.append("prices", spark.sql("SELECT 1.5 AS price, 7 AS item"))

    reopened = Warehouse(spark, warehouse.root)
    assert reopened.tables() == ["prices"]
    assert collect_tuples(reopened.table("prices")) == [(7, 1.5, None)]
    with reopened.change() as txn:
        with pytest.raises(ValueError, match="colour"):
            txn.append("prices", spark.sql("SELECT 'red' AS colour"))
        with pytest.raises(ArithmeticException):
            txn.append("prices", spark.sql("SELECT 1000 AS price"))
        txn.drop("prices")
    with pytest.raises(TableNotFound):
        warehouse.table("prices")


def test_attach_rejects_schema_mismatch(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(3))
        txn.attach("numbers", "id BIGINT", [])
        with pytest.raises(TableExists, match="other columns"):
            txn.attach("numbers", "id string", [])


def test_failed_transaction_commits_nothing(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), warehouse.change() as txn:
        txn.replace("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert warehouse.table("numbers").count() == 3
    assert warehouse.unused_folders() == txn.paths("numbers")


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(3))
    snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(5))
    assert (snapshot.table("numbers").count(), warehouse.table("numbers").count()) == (
        3,
        5,
    )


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentChange), warehouse.change() as slow_txn:
        slow_txn.create("slow", "id bigint")
        with Warehouse(spark, warehouse.root).change() as quick_txn:
            quick_txn.create("quick", "id bigint")
    assert warehouse.tables() == ["quick"]


def test_take_out_removes_only_files_with_matching_rows(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("stock", spark.range(40, numPartitions=4))
        txn.append("stock", spark.range(40, 80, numPartitions=4))
        files_before = set(txn.table("stock").inputFiles())
        unaffected_dir = txn.paths("stock")[1]
        removed_df = txn.take_out(
            "stock", txn.with_source_file("stock").filter("id = 38")
        )
    stock_df = warehouse.table("stock")
    assert sorted(collect_tuples(removed_df)) == [(key,) for key in range(30, 40)]
    assert (stock_df.count(), len(files_before & set(stock_df.inputFiles()))) == (70, 7)
    assert (txn.paths("stock")[0], len(txn.paths("stock"))) == (unaffected_dir, 4)


def test_change_log_compacts_only_small_directories(spark, warehouse):
    log = ChangeLog("stock", ("id",))
    with warehouse.change() as txn:
        log.upsert(txn, spark.range(1000).withColumn("units", lit(99)))
        (large_dir,) = txn.paths("stock")
        for units in range(9, 0, -1):
            log.upsert(txn, spark.range(998, 1002).withColumn("units", lit(units)))
    current_rows = sorted(collect_tuples(log.read(warehouse.snapshot())))
    assert current_rows == [(key, 99 if key < 998 else 1) for key in range(1002)]
    assert (txn.paths("stock")[0], len(txn.paths("stock"))) == (large_dir, 4)


def test_append_new_rows_keeps_batch_duplicates_and_skips_existing_rows(
    spark, warehouse
):
    duplicates_df = create_staged_df(
        spark, make_staged_row(customer_id=None), make_staged_row(customer_id=None)
    )
    with warehouse.change() as txn:
        append_new_rows(txn, "aside", duplicates_df)
        append_new_rows(
            txn,
            "aside",
            duplicates_df.union(create_staged_df(spark, make_staged_row(age=None))),
        )
    assert warehouse.table("aside").count() == 3


def test_temporary_tables_cleans_up_only_its_own_intermediates(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = scratch.materialize(spark.range(1), "outer")
    with scratch.temporary_tables(spark) as materialize_result:
        inner_df = scratch.materialize(outer_df, "inner")
        result_df = materialize_result(inner_df, "result")
        assert spark.conf.get("spark.checkpoint.dir") in inner_df.inputFiles()[0]
    assert (
        exists_on_disk(outer_df),
        exists_on_disk(inner_df),
        exists_on_disk(result_df),
    ) == (True, False, True)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(StarmartError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session("yarn"))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ["a", " ", "\t", ",", '"', "\\", "\n", "\r", "#", "\0", "\ufeff", " "]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    null_fields = dict.fromkeys(WIDE_LAYOUT.columns)
    df = create_staged_df(
        spark,
        make_staged_row(**null_fields),
        *(make_staged_row(transaction_id=t, gender=t) for t in texts),
    )
    export_dir = str(tmp_path / "export")
    write_csv(df, export_dir, WIDE_LAYOUT)
    assert to_multiset(read_csv(spark, export_dir, WIDE_LAYOUT)) == to_multiset(
        df.drop("received_at")
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(df, export_dir, WIDE_LAYOUT)


def test_jdbc_write_restarts_when_task_retry_duplicates_rows(spark, monkeypatch):
    row_counts = iter([6, 3])
    monkeypatch.setattr(Database, "row_count", lambda *_: next(row_counts))
    Database.embedded(spark).write(spark.range(3), "numbers")
    assert next(row_counts, None) is None


def test_database_loads_from_settings_and_hides_credentials_in_repr():
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:example://host/shop",
        "password": "made-up",
        "connections": "3",
    }
    conf = SimpleNamespace(
        getAll={f"spark.starmart.jdbc.{k}": v for k, v in settings.items()}
    )
    database = Database.from_settings(SimpleNamespace(conf=conf))
    assert database == Database("jdbc:example://host/shop", {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)


def test_overlapping_session_settings_do_not_leak_config(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(session_settings(spark, {"spark.starmart.trial": "on"}))
    first.close()
    second.close()
    assert spark.conf.get("spark.starmart.trial", None) is None
