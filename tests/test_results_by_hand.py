"""Test every report and audit on a small dataset against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal
from math import log

import pytest

from starmart.models import jobs as models
from starmart.plans import repair
from starmart.quality import jobs as quality
from starmart.reports import jobs as reports
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    job_name,
    make_staged_row,
    collect_tuples,
    write_tables,
)

# A Monday, the Monday a year later, the Thursday after it, and a Thursday in February.
OLD = date(2023, 1, 2)
MON = date(2024, 1, 1)
THU = date(2024, 1, 4)
FEB = date(2024, 2, 1)
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
NOON = datetime(2024, 3, 1, 12)
LATER = datetime(2024, 4, 2)

# Columns: sales key, transaction ID, customer key, product key, date key, quantity, price, total.
FACT_ROWS = [
    (1, "a", 1, 1, 1, 1, 10, 10),
    (2, "t1", 2, 1, 2, 3, 10, 30),
    (3, "t2", 1, 2, 2, 1, 50, 50),
    (4, "d", 3, 2, 3, 2, 5, 10),
    (5, "e", 1, 1, 4, -1, 12, -12),
    (6, "f", None, 9, 9, -1, 1, -1),
]

STAGED_ROWS = [
    make_staged_row(),
    make_staged_row(),
    make_staged_row(
        customer_id="B",
        transaction_date="2024-04-01",
        total_amount=12,
        received_at=LATER,
    ),
    make_staged_row(transaction_id="t2", age=None, price_per_unit=50, total_amount=50),
    make_staged_row(
        transaction_id="t3", product_category=" books", transaction_date="2024-3-1"
    ),
    make_staged_row(transaction_id=None, customer_id=None, transaction_date="soon"),
]

REORDERED_HEADER = CSV_HEADER.replace(
    "Age,Product Category,Quantity", "Quantity,Product Category,Age"
)

EXPECTED_RESULTS = {
    reports.revenue_rollup: [
        ("category", 2023, 1, "Books", 1, 1, 10),
        ("category", 2024, 1, "Books", 1, 3, 30),
        ("category", 2024, 1, "Toys", 2, 3, 60),
        ("category", 2024, 2, "Books", 1, -1, -12),
        ("month", 2023, 1, None, 1, 1, 10),
        ("month", 2024, 1, None, 3, 6, 90),
        ("month", 2024, 2, None, 1, -1, -12),
        ("year", 2023, None, None, 1, 1, 10),
        ("year", 2024, None, None, 4, 5, 78),
        ("total", None, None, None, 5, 6, 88),
    ],
    reports.demographic_cube: [
        (0, "F", 30, "Books", 3, 1, 28),
        (0, "F", 30, "Toys", 1, 1, 50),
        (0, "F", -10, "Toys", 1, 1, 10),
        (1, "F", 30, None, 4, 1, 78),
        (1, "F", -10, None, 1, 1, 10),
        (2, "F", None, "Books", 3, 1, 28),
        (2, "F", None, "Toys", 2, 2, 60),
        (3, "F", None, None, 5, 2, 88),
        (4, None, 30, "Books", 3, 1, 28),
        (4, None, 30, "Toys", 1, 1, 50),
        (4, None, -10, "Toys", 1, 1, 10),
        (5, None, 30, None, 4, 1, 78),
        (5, None, -10, None, 1, 1, 10),
        (6, None, None, "Books", 3, 1, 28),
        (6, None, None, "Toys", 2, 2, 60),
        (7, None, None, None, 5, 2, 88),
    ],
    reports.weekday_revenue: [
        ("Books", "MONDAY", 2, 2, 40, 20.0, 40 / 28),
        ("Books", "THURSDAY", 1, 1, -12, -12.0, -12 / 28),
        ("Toys", "MONDAY", 1, 1, 50, 50.0, 5 / 6),
        ("Toys", "THURSDAY", 1, 1, 10, 10.0, 1 / 6),
    ],
    reports.monthly_growth: [
        ("Books", date(2023, 1, 1), 10, None, None, None, 10),
        ("Books", MON, 30, None, 10, 2.0, 30),
        ("Books", FEB, -12, 30, None, None, 18),
        ("Toys", MON, 60, None, None, None, 60),
    ],
    reports.trailing_revenue: [
        ("Books", OLD, 10, 10, 10),
        ("Books", MON, 30, 30, 30),
        ("Books", THU, 0, 30, 30),
        ("Books", FEB, -12, -12, -12),
        ("Toys", OLD, 0, 0, 0),
        ("Toys", MON, 50, 50, 50),
        ("Toys", THU, 10, 60, 60),
        ("Toys", FEB, 0, 0, 0),
    ],
    reports.calendar_gaps: [
        ("Books", date(2023, 1, 3), date(2023, 12, 31), 363),
        ("Books", date(2024, 1, 2), date(2024, 1, 31), 30),
        ("Toys", date(2024, 1, 2), date(2024, 1, 3), 2),
    ],
    reports.top_customers_by_category: [
        (2023, "Books", 1, "A", 1, 10),
        (2024, "Books", 1, "A", 2, 18),
        (2024, "Toys", 1, "A", 1, 50),
        (2024, "Toys", 2, "B", 1, 10),
    ],
    reports.customer_lifetime: [
        ("A", OLD, FEB, 3, 4, 78, 364, "Books"),
        ("B", THU, THU, 1, 1, 10, None, "Toys"),
    ],
    reports.customer_rfm: [("A", 0, 3, 78, 3, 3, 3), ("B", 28, 1, 10, 1, 1, 1)],
    reports.customer_abc: [("A", 78, 1, 78, "A"), ("B", 10, 2, 88, "B")],
    reports.cohort_retention: [
        (date(2023, 1, 1), 0, 1, 1, 1.0, 10),
        (date(2023, 1, 1), 12, 1, 1, 1.0, 80),
        (date(2023, 1, 1), 13, 1, 1, 1.0, -12),
        (MON, 0, 1, 1, 1.0, 10),
    ],
    reports.rolling_active_customers: [
        (OLD, 1, 1, 1, 1),
        (MON, 0, 1, 1, 1),
        (THU, 1, 1, 2, 2),
        (FEB, 0, 1, 1, 2),
    ],
    reports.category_pairs: [("Books", "Toys", 1, 3, 2, 4 / 6)],
    reports.match_returns: [
        (5, "A", "Books", FEB, -12, 2, 31, 2),
        (6, None, None, None, -1, None, None, None),
    ],
    reports.revenue_restatements: [
        (MARCH, MARCH, 3, 70, 3, 70),
        (MARCH, APRIL, 2, 60, -1, -10),
        (APRIL, APRIL, 1, 12, 1, 12),
    ],
    quality.staging_profile: [
        ("transaction_id", 6, 1, 3, 3, 2, None, None),
        ("transaction_date", 6, 0, 4, 3, 10, None, None),
        ("customer_id", 6, 1, 2, 4, 1, None, None),
        ("gender", 6, 0, 1, 6, 6, None, None),
        ("age", 6, 1, 1, 5, None, 30, 30),
        ("product_category", 6, 0, 2, 5, 6, None, None),
        ("quantity", 6, 0, 1, 6, None, 1, 1),
        ("price_per_unit", 6, 0, 2, 5, None, 10, 50),
        ("total_amount", 6, 0, 3, 4, None, 10, 50),
    ],
    quality.strict_schema_misfits: [
        ("t2", NOON, "age", "missing"),
        (None, NOON, "transaction_date", "invalid"),
    ],
    quality.date_text_audit: [
        ("2024-03-01", "collision", MARCH, 3),
        ("2024-3-1", "collision", MARCH, 1),
        ("soon", "invalid", None, 1),
    ],
    quality.amount_mismatches: [("t1", LATER, 1, 10, 12, 10, 2)],
    quality.price_outliers: [("t2", NOON, "Books", 50, 10, 10, "high")],
    quality.category_spellings: [("Books", 5, "Books", 2), (" books", 1, "Books", 2)],
    quality.lost_transactions: [
        (None, "soon", None, "Female", 30, "Books", 1, 10, 10, True, False, True)
    ],
    quality.customer_fanout: [("A", 2, 4, 4, 80)],
    quality.revenue_bridge: [
        (MARCH, 4, 0, 4, 8, 80, 0, 80, 160),
        (APRIL, 1, 0, 0, 1, 12, 0, 0, 12),
        (None, 1, 1, 0, 0, 10, 10, 0, 0),
    ],
    quality.arrival_delays: [(MARCH, 0, 0, 0, 0), (APRIL, 1, 1, 1, 1)],
    quality.feed_column_order: [
        ("a", "in_order", ""),
        ("b", "in_order", ""),
        ("c", "absent", ""),
        ("d", "incomplete", "age,quantity"),
    ],
    quality.redelivered_files: [
        ("a", 2, "a", False),
        ("b", 2, "a", True),
        ("c", 2, "c", False),
        ("d", 1, "d", False),
    ],
    quality.repeated_transaction_ids: [("t1", 3, 2, 2, NOON, LATER)],
    quality.staging_warehouse_diff: [
        ("t1", "changed", 3, 1),
        ("t2", "same", 1, 1),
        ("t3", "staged_only", 1, 0),
        *((transaction_id, "stored_only", 0, 1) for transaction_id in "adef"),
    ],
    quality.linked_customers: [("A", "A", 2), ("B", "A", 2)],
    quality.null_key_facts: [(6, "f", 9, None, 9, -1)],
    quality.foreign_key_violations: [(6, "fk_date", 9), (6, "fk_product", 9)],
}


def normalize_amounts(rows):
    """Return the rows with whole-number Decimal values converted to int."""
    return [
        tuple(int(v) if isinstance(v, Decimal) and v % 1 == 0 else v for v in r)
        for r in rows
    ]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    incomplete_header = REORDERED_HEADER.removesuffix(",Total Amount")
    files = {
        "a": [CSV_HEADER, "x"],
        "b": [CSV_HEADER, "x"],
        "c": ["x", CSV_HEADER],
        "d": [incomplete_header],
    }
    return write_tables(
        tmp_path_factory.mktemp("small"),
        stored_dim_customer=[(1, "A", "F", 30), (2, "A", "F", 39), (3, "B", "F", -1)],
        stored_dim_product=[(1, "Books"), (2, "Toys")],
        stored_dim_date=list(enumerate([OLD, MON, THU, FEB], start=1)),
        stored_fact_sales=FACT_ROWS,
        staged_transactions=STAGED_ROWS,
        feed_lines=[
            (name, *line) for name, lines in files.items() for line in enumerate(lines)
        ],
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=job_name)
def test_job_returns_expected_rows(spark, small_dir, job):
    assert_same_rows(
        normalize_amounts(collect_tuples(job(spark, small_dir))), EXPECTED_RESULTS[job]
    )


def test_frequent_category_sets_require_min_support_of_five_customers(spark, tmp_path):
    baskets = ["abc"] * 4 + ["ab", "c"]
    purchases = [
        (key, ord(category))
        for key, basket in enumerate(baskets)
        for category in basket
    ]
    data_dir = write_tables(
        tmp_path,
        stored_dim_customer=[(key, str(key)) for key in range(6)],
        stored_dim_product=[(ord(category), category) for category in "abc"],
        stored_fact_sales=[
            (key, None, *dim_keys) for key, dim_keys in enumerate(purchases)
        ],
    )
    assert sorted(collect_tuples(reports.frequent_category_sets(spark, data_dir))) == [
        (["a"], 1, 5, 5 / 6),
        (["a", "b"], 2, 5, 5 / 6),
        (["b"], 1, 5, 5 / 6),
        (["c"], 1, 5, 5 / 6),
    ]


def test_elasticity_is_minus_one_when_doubling_price_halves_quantity(spark, tmp_path):
    facts = [(key, None, None, 1, None, 2**key, 8 // 2**key) for key in range(3)]
    data_dir = write_tables(
        tmp_path, stored_dim_product=[(1, "Toys")], stored_fact_sales=facts
    )
    actual = collect_tuples(models.price_elasticity(spark, data_dir))
    assert_same_rows(actual, [("Toys", 3, -1.0, log(8), 1.0)])


def test_reports_primary_key_violations_in_pending_inserts(spark, tmp_path):
    inserts = [("A", None, None, key) for key in (1, 2, 3, 3, None)]
    data_dir = write_tables(
        tmp_path, stored_dim_customer=[(1,)], customer_inserts=inserts
    )
    expected = [(1, "repeated", 1, 1), (3, "repeated", 0, 2), (None, "missing", 0, 1)]
    assert_same_rows(
        collect_tuples(quality.primary_key_violations(spark, data_dir)), expected
    )


def test_category_spellings_merge_into_lowest_key_with_staged_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        staged_transactions=STAGED_ROWS,
        stored_dim_product=[
            (1, "BOOKS "),
            (2, "books"),
            (3, None),
            (4, None),
            (5, "toys"),
        ],
        stored_fact_sales=[(key, None, None, key) for key in (2, 4, 5, 9)],
    )
    merged_df = repair.merge_category_spellings(spark, data_dir)
    key_mappings = sorted(
        collect_tuples(
            merged_df.select("old_product_key", "product_key", "product_category")
        )
    )
    assert key_mappings == [(2, 1, "Books"), (4, 4, None), (5, 5, "toys"), (9, 9, None)]
