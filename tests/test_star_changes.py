"""Test builds and merges with generated keys for SQL parity, key integrity and idempotency."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from starmart.errors import ConstraintViolation
from starmart.plans import (
    archive,
    constrained,
    corrections,
    history,
    incremental,
    merge,
    repair,
    star_build,
    summary,
)
from starmart.plans import duckdb_sql as sql
from starmart.plans.summary import SUMMARY, refresh_summary, summarise_facts
from starmart.plans.validation import reconcile
from starmart.reports.sales import daily_category_sales
from starmart.retail import CUSTOMER, FACT, QUARANTINE, WIDE_STAR
from starmart.sources.datasets import SalesStar, read_star, create_working_copy
from starmart.sources.warehouse import Warehouse
from starmart.specs import DateDimension, Star
from tests.support import (
    assert_matches_sql,
    assert_sequential_keys,
    assert_one_key_per_member,
    to_multiset,
    create_df,
    job_name,
    run_duckdb_sql,
    make_staged_row,
    create_staged_df,
    collect_tuples,
    write_tables,
)


def assert_existing_keys_preserved(rows, key_col):
    """Assert that existing rows keep their keys and new rows get unique, higher keys."""
    existing_keys = [row[key_col] for row in rows if row["stored_key"] is not None]
    assert existing_keys == [
        row["stored_key"] for row in rows if row["stored_key"] is not None
    ]
    assert sorted({row[key_col] for row in rows})[: len(existing_keys)] == sorted(
        existing_keys
    )
    assert len({row[key_col] for row in rows}) == len(rows)


def test_standard_fact(run, data_dir):
    fact_df = run(star_build.build_fact_sales)
    facts = assert_matches_sql(fact_df, data_dir, sql.SALES_FACT_CONTENT, ["sales_key"])
    assert_sequential_keys(facts, "sales_key")


def test_fact_with_unknown_members(run, data_dir):
    fact_df = run(star_build.fact_with_unknown_members)
    surrogate_key_cols = ["sales_key", "customer_key", "product_key"]
    facts = assert_matches_sql(
        fact_df, data_dir, sql.LOSSLESS_FACT_CONTENT, surrogate_key_cols
    )
    assert_one_key_per_member(facts, "customer_key", *CUSTOMER.columns)
    for key, natural_key in (
        ("customer_key", "customer_id"),
        ("product_key", "product_category"),
    ):
        assert all(
            row[key] == -1 if row[natural_key] is None else row[key] > 0
            for row in facts
        )
    assert len({row["sales_key"] for row in facts}) == len(facts)


def test_appended_customers(run, data_dir):
    result_df = run(incremental.append_customers)
    rows = assert_matches_sql(
        result_df, data_dir, sql.APPENDED_CUSTOMERS_CONTENT, ["customer_key"]
    )
    explicit_key_rows = [row for row in rows if row["origin"] != "generated"]
    assert all(row["customer_key"] == row["given_key"] for row in explicit_key_rows)
    max_key = max((row["given_key"] for row in explicit_key_rows), default=0)
    assert_sequential_keys(
        [row for row in rows if row["origin"] == "generated"], "customer_key", max_key
    )


def test_extended_dimensions(run, data_dir):
    result_df = run(incremental.incremental_dimension_load)
    rows = assert_matches_sql(
        result_df, data_dir, sql.EXTENDED_DIMENSIONS_CONTENT, ["member_key"]
    )
    for name in ("customer", "product"):
        assert_existing_keys_preserved(
            [row for row in rows if row["dimension"] == name], "member_key"
        )
    for row in (row for row in rows if row["dimension"] == "date"):
        assert row["member_key"] == (
            row["stored_key"] or int(f"{row['full_date']:%Y%m%d}")
        )


def test_appended_facts(run, data_dir):
    appended_df = run(incremental.incremental_fact_append)
    facts = assert_matches_sql(
        appended_df, data_dir, sql.APPENDED_FACTS_CONTENT, ["sales_key"]
    )
    ((max_key,),) = collect_tuples(
        run_duckdb_sql(data_dir, "SELECT max(sales_key) FROM stored_fact_sales")
    )
    assert len(
        {row["sales_key"] for row in facts if row["sales_key"] > max_key}
    ) == len(facts)


def test_merged_facts(run, data_dir):
    merged_df = run(merge.fact_upsert)
    facts = assert_matches_sql(
        merged_df, data_dir, sql.MERGED_FACT_CONTENT, ["sales_key"]
    )
    assert_existing_keys_preserved(facts, "sales_key")


def test_overwritten_customers(run, data_dir):
    merged_df = run(merge.customer_overwrite)
    rows = assert_matches_sql(
        merged_df, data_dir, sql.OVERWRITTEN_CUSTOMERS_CONTENT, ["customer_key"]
    )
    assert_existing_keys_preserved(rows, "customer_key")


def test_constrained_star_load(run, data_dir):
    result_df = run(constrained.constrained_star_load)
    rows = assert_matches_sql(
        result_df, data_dir, sql.CONSTRAINED_FACTS_CONTENT, ["sales_key"]
    )
    assert {row["sales_key"] for row in rows if row["problem"]} <= {None}
    inserted = [row for row in rows if not row["problem"]]
    explicit_key_rows = [row for row in inserted if row["given_key"] is not None]
    assert all(row["sales_key"] == row["given_key"] for row in explicit_key_rows)
    max_key = max((row["given_key"] for row in explicit_key_rows), default=0)
    assert_sequential_keys(
        [row for row in inserted if row["given_key"] is None], "sales_key", max_key
    )


def test_reloaded_facts(run, data_dir):
    reloaded_df = run(corrections.reload_corrected_rejects)
    facts = assert_matches_sql(
        reloaded_df, data_dir, sql.RELOADED_FACT_CONTENT, ["sales_key"]
    )
    assert_sequential_keys(facts, "sales_key")


def test_customer_history(run, data_dir):
    history_df = run(history.customer_history)
    rows = assert_matches_sql(
        history_df, data_dir, sql.CUSTOMER_HISTORY_CONTENT, ["customer_key"]
    )
    assert_one_key_per_member(rows, "customer_key", "customer_id", "version_no")


def test_point_in_time_fact(run, data_dir):
    fact_df = run(history.fact_point_in_time)
    rows = assert_matches_sql(
        fact_df, data_dir, sql.POINT_IN_TIME_FACT_CONTENT, ["customer_key"]
    )
    assert_one_key_per_member(rows, "customer_key", "customer_id", "valid_from")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "check",
    [test_fact_with_unknown_members, test_appended_facts, test_merged_facts],
    ids=job_name,
)
def test_facts_match_sql_with_broadcast_disabled(spark, sample_dir, check):
    check(lambda job: job(spark, sample_dir), sample_dir)


def test_lossless_star_has_unknown_member_in_every_dimension(
    spark, awkward_dir, warehouse
):
    star_build.fact_with_unknown_members(spark, awkward_dir, warehouse.root)
    star_build.verify_keys(warehouse.snapshot(), WIDE_STAR)
    for dimension in WIDE_STAR.dimensions:
        key, *attributes = min(collect_tuples(warehouse.table(dimension.table)))
        assert (key, set(attributes)) == (-1, {None})


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (incremental.incremental_dimension_load, WIDE_STAR.tables[:-1]),
        (incremental.incremental_fact_append, [*WIDE_STAR.tables, QUARANTINE]),
        (merge.fact_upsert, [*WIDE_STAR.tables, QUARANTINE]),
        (merge.customer_overwrite, [CUSTOMER.table]),
        (repair.repair_fanout, [CUSTOMER.table, FACT]),
        (repair.merge_category_spellings, ["dim_product", FACT]),
        (summary.summary_refresh, [SUMMARY]),
        (incremental.append_customers, [CUSTOMER.table, "dim_customer_refused"]),
        (
            constrained.constrained_star_load,
            [*WIDE_STAR.tables, QUARANTINE, "fact_sales_refused"],
        ),
    ],
    ids=job_name,
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job, tables):
    def run_and_collect():
        job(spark, awkward_dir, warehouse.root)
        return [to_multiset(warehouse.table(name)) for name in tables]

    assert run_and_collect() == run_and_collect()


@pytest.mark.parametrize(
    "job", [incremental.incremental_fact_append, merge.fact_upsert], ids=job_name
)
def test_load_adds_dimension_members_and_quarantines_invalid_rows(spark, tmp_path, job):
    invalid_rows = [
        make_staged_row(transaction_id=None),
        make_staged_row(transaction_id="t2", transaction_date="soon"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        staged_transactions=[make_staged_row(age=None), *invalid_rows],
    )
    job(spark, data_dir, str(tmp_path / "out"))
    snapshot = Warehouse(spark, str(tmp_path / "out")).snapshot()
    assert to_multiset(snapshot.table(QUARANTINE)) == to_multiset(
        create_staged_df(spark, *invalid_rows)
    )
    assert collect_tuples(snapshot.table(FACT)) == [
        (1, "t1", 1, 1, 20240301, 1, 10, 10)
    ]
    assert collect_tuples(snapshot.table("dim_customer")) == [(1, "A", "Female", None)]
    assert collect_tuples(snapshot.table("dim_date"))[0][2:] == (
        2024,
        3,
        1,
        "FRIDAY   ",
    )


def test_custom_star_supports_two_date_dimensions_and_appends(spark, warehouse):
    rented_dim = DateDimension(
        "dim_rented", "rented_key", source="rented", calendar_key=False
    )
    returned_dim = DateDimension("dim_returned", "returned_key", source="returned")
    with pytest.raises(ValueError, match="full_date"):
        Star("rentals", "rental_key", (rented_dim, returned_dim), ("minutes",))
    returned_dim = replace(returned_dim, natural_key=("return_date",))
    star = Star("rentals", "rental_key", (rented_dim, returned_dim), ("minutes",))

    def create_rental_df(day):
        return spark.sql(
            f"SELECT date'{day}' AS rented, '2024-6-9' AS returned, 5 AS minutes"
        )

    with warehouse.change() as txn:
        star_build.build_star(txn, create_rental_df("2024-06-08"), star)
        report_df = reconcile(create_rental_df("2024-06-08"), txn, star, "minutes")
        assert to_multiset(report_df.select("ok")) == {(True,): 3, (None,): 4}
        star_build.append_to_star(txn, create_rental_df("2024-06-07"), star)
        star_build.verify_keys(txn, star)
    assert sorted(collect_tuples(warehouse.table("rentals"))) == [
        (1, 1, 20240609, 5),
        (2, 2, 20240609, 5),
    ]


def test_inserts_with_conflicting_keys_are_quarantined(spark, tmp_path, warehouse):
    conflicting_rows = [
        ("B", None, None, 5),
        ("C", None, None, 90),
        ("C", None, None, 90),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stored_dim_customer=[(5, "A", None, None)],
        customer_inserts=[
            *conflicting_rows,
            ("D", None, None, 7),
            ("E", None, None, None),
        ],
    )
    incremental.append_customers(spark, data_dir, warehouse.root)
    customers_df = warehouse.table("dim_customer").select("customer_key", "customer_id")
    assert sorted(collect_tuples(customers_df)) == [(5, "A"), (7, "D"), (8, "E")]
    assert to_multiset(warehouse.table("dim_customer_refused")) == to_multiset(
        conflicting_rows
    )


def test_late_arriving_row_rewrites_only_its_summary_partition(
    spark, awkward_dir, warehouse
):
    star = read_star(spark, awkward_dir)
    with warehouse.change() as txn:
        summarise_facts(txn, star)
        files_before = set(txn.table(SUMMARY).inputFiles())
        late_df = create_staged_df(
            spark, make_staged_row(transaction_id="late", transaction_date="2022-12-24")
        )
        refresh_summary(txn, late_df, star.fact)
    replaced_files = files_before - set(warehouse.table(SUMMARY).inputFiles())
    assert [path.split("/")[-2] for path in replaced_files] == ["part=2022-12-01"]


def test_summary_refresh_includes_new_row_for_existing_transaction(
    spark, tmp_path, warehouse
):
    rows = [make_staged_row(), make_staged_row(total_amount=Decimal(25))]
    for row_count in (1, 2):
        data_dir = write_tables(
            tmp_path / str(row_count), staged_transactions=rows[:row_count]
        )
        summary_df = summary.summary_refresh(spark, data_dir, warehouse.root)
    assert collect_tuples(summary_df) == [(date(2024, 3, 1), "Books", 2, 2, 35)]


def test_reports_include_sales_for_repaired_date_key(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        stored_dim_product=[(1, "Books")],
        stored_fact_sales=[
            (1, "t0", 1, 1, 20240301, 1, None, Decimal(1)),
            (2, "", 1, 1, 20240230),
        ],
        staged_transactions=[make_staged_row()],
    )
    repair.repair_foreign_keys(spark, data_dir, warehouse.root)
    incremental.incremental_fact_append(spark, data_dir, warehouse.root)
    star = SalesStar.of(warehouse.snapshot())
    assert collect_tuples(daily_category_sales(star)) == [
        ("Books", date(2024, 3, 1), 2, 2, 11)
    ]
    assert sorted(collect_tuples(star.dates)) == [
        (20240230, None, None, None, None, None),
        (20240301, date(2024, 3, 1), 2024, 3, 1, "FRIDAY   "),
    ]


def test_append_with_duplicate_dimension_key_commits_nothing(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        stored_dim_customer=[(1, "A", "Female", 30), (1, "A", "Female", 31)],
        staged_transactions=[make_staged_row()],
    )
    with pytest.raises(ConstraintViolation, match="customer_key = 1 is repeated"):
        incremental.incremental_fact_append(spark, data_dir, warehouse.root)
    assert warehouse.table(FACT).isEmpty() and warehouse.table("dim_product").isEmpty()


def test_populated_constrained_star_accepts_explicit_keys_and_rejects_duplicates(
    spark, warehouse
):
    def insert_facts(*keys):
        with warehouse.change() as txn:
            for table, schema in constrained.SCHEMAS.items():
                txn.attach(table, schema, [])
            constrained.insert_valid_facts(
                txn, create_df(spark, "stored_fact_sales", zip(keys))
            )

    insert_facts(5, None)
    insert_facts(None, 2, 20)
    with pytest.raises(ConstraintViolation, match="sales_key = 6 is repeated"):
        insert_facts(6, 30)
    assert sorted(row.sales_key for row in warehouse.table(FACT).collect()) == [
        2,
        5,
        6,
        20,
        21,
    ]


def test_archiving_resumes_after_failure(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "data",
        stored_dim_date=[
            (1, date(2024, 1, 31)),
            (2, date(2024, 2, 1)),
            (3, date(2024, 3, 9)),
        ],
        stored_dim_customer=[(1, "both"), (2, "unused"), (3, "old")],
        stored_fact_sales=[
            (9, "a", 3, 1, 1),
            (2, "b", 1, 1, 2),
            (3, "c", 1, 1, 3),
            (4, "undated"),
        ],
    )
    live_warehouse = create_working_copy(spark, data_dir, WIDE_STAR.tables)
    archive_warehouse = Warehouse(spark)

    def collect_keys(table):
        return [
            sorted(row[0] for row in wh.table(table).collect())
            for wh in (live_warehouse, archive_warehouse)
        ]

    def simulate_crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(archive, "_reconcile", simulate_crash)
        archive.move_to_archive(live_warehouse, archive_warehouse, retention_months=2)
    assert collect_keys(FACT) == [[2, 3, 4, 9], [9]]

    archive.move_to_archive(live_warehouse, archive_warehouse, retention_months=1)
    assert (collect_keys(FACT), collect_keys("dim_customer")) == (
        [[3, 4], [2, 9]],
        [[1, 2], [1, 3]],
    )
    partitions = sorted(
        path.split("/")[-2] for path in archive_warehouse.table(FACT).inputFiles()
    )
    assert partitions == ["part=2024-01-01", "part=2024-02-01"]
    with live_warehouse.change() as txn:
        appended_df = incremental.append_new_transactions(
            txn, create_staged_df(spark, make_staged_row())
        )
    assert collect_tuples(appended_df.select("sales_key", "customer_key")) == [(10, 4)]
