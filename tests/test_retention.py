"""Test that archived facts are restored unchanged and customer anonymisation preserves sales."""

from datetime import date

import pytest

from starmart.cli import main
from starmart.errors import ConstraintViolation
from starmart.plans.anonymity import anonymise_customers, find_inactive_customers
from starmart.plans.archive import move_to_archive, restore_from_archive
from starmart.plans.incremental import append_new_transactions
from starmart.retail import CUSTOMER, FACT, WIDE_STAR
from starmart.sources.datasets import read_star, create_working_copy
from starmart.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_staged_row,
    create_staged_df,
    collect_tuples,
    write_files,
    write_tables,
)

DAYS = [(1, date(2024, 1, 31)), (2, date(2024, 2, 1)), (3, date(2024, 3, 9))]


@pytest.fixture
def live(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        stored_dim_date=DAYS,
        stored_dim_customer=[
            (1, "A", "Male", 30),
            (2, "B", "Male", 40),
            (3, "B", "Male", 41),
        ],
        stored_fact_sales=[
            (1, "a", 2, 1, 1),
            (2, "b", 3, 1, 2),
            (3, "c", 1, 1, 3),
            (4, "undated"),
        ],
    )
    return create_working_copy(spark, data_dir, WIDE_STAR.tables)


def snapshot_tables(warehouse):
    return {name: to_multiset(warehouse.table(name)) for name in WIDE_STAR.tables}


def keys(warehouse, table_name):
    return sorted(row[0] for row in collect_tuples(warehouse.table(table_name)))


def test_restoring_period_by_period_undoes_archiving(spark, live):
    snapshot = snapshot_tables(live)
    archive = Warehouse(spark)
    assert main(["archive", live.root, archive.root, "--months", "1"]) == 0
    assert main(["restore", live.root, archive.root, "2024-02-01", "2024-02-29"]) == 0
    assert [keys(warehouse, FACT) for warehouse in (live, archive)] == [[2, 3, 4], [1]]
    assert [keys(warehouse, CUSTOMER.table) for warehouse in (live, archive)] == [
        [1, 3],
        [2],
    ]

    restore_from_archive(live, archive, date(2024, 1, 1), date(2024, 12, 31))
    assert snapshot_tables(live) == snapshot
    assert not any(snapshot_tables(archive).values())


def test_restore_aborts_when_surrogate_keys_were_reassigned(spark, live):
    archive = Warehouse(spark)
    move_to_archive(live, archive, retention_months=1)
    with live.change() as txn:
        txn.replace(
            CUSTOMER.table, txn.table(CUSTOMER.table).replace(1, 2, CUSTOMER.key)
        )
    versions = live.version, archive.version
    with pytest.raises(
        ConstraintViolation, match="customer_key 2 means another customer"
    ):
        restore_from_archive(live, archive, date(2024, 1, 1), date(2024, 12, 31))
    assert (live.version, archive.version) == versions


def test_archive_rejects_same_root_as_source_warehouse(spark, warehouse):
    with pytest.raises(ValueError, match="folder of its own"):
        move_to_archive(warehouse, Warehouse(spark, warehouse.root))


@pytest.mark.usefixtures("no_broadcast")
def test_anonymised_customers_share_one_placeholder_dimension_row(
    spark, live, tmp_path
):
    def get_customer_keys_by_sale():
        return dict(collect_tuples(live.table(FACT).select("sales_key", CUSTOMER.key)))

    ids_path = write_files(tmp_path / "ids", {"ids.txt": "B\nB\nnobody\n"})
    assert main(["anonymise", live.root, ids_path]) == 0
    assert to_multiset(live.table(CUSTOMER.table)) == to_multiset(
        [(1, "A", "Male", 30), (-1, None, None, None)]
    )
    assert get_customer_keys_by_sale() == {1: -1, 2: -1, 3: 1, 4: None}

    with live.change() as txn:
        anonymise_customers(
            txn, spark.sql("VALUES ('A'), ('B'), (NULL)").toDF("customer_id")
        )
        append_new_transactions(txn, create_staged_df(spark, make_staged_row()))
    assert get_customer_keys_by_sale() == {1: -1, 2: -1, 3: -1, 4: None, 5: 4}


def test_only_customers_known_to_have_stopped_buying_are_inactive(spark, tmp_path):
    ids = [
        "gone",
        "just in time",
        "came back",
        "came back",
        "undated",
        "staged",
        "future",
        "new",
    ]
    sales = [(0, 1), (1, 2), (2, 1), (3, 3), (4, 1), (4, None), (5, 1), (6, 4), (8, 1)]
    data_dir = write_tables(
        tmp_path,
        stored_dim_date=[*DAYS, (4, date(2999, 1, 1))],
        stored_dim_customer=list(enumerate([*ids, None])),
        stored_fact_sales=[
            (key, "t", customer_key, 1, date_key)
            for key, (customer_key, date_key) in enumerate(sales)
        ],
    )
    staging_df = create_staged_df(
        spark, make_staged_row(customer_id="staged"), make_staged_row(customer_id=None)
    )
    assert collect_tuples(
        find_inactive_customers(read_star(spark, data_dir), staging_df, 2)
    ) == [("gone",)]
