"""Test that estimates meet their error bounds and samples are subsets of the source tables."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from starmart.functions.duckdb_sql import DENORMALIZED_FACTS
from starmart.operators.sketches import find_frequent_values
from starmart.plans.duckdb_sql import FLAT_SALES
from starmart.quality import jobs as quality
from starmart.reports import jobs as reports
from tests.support import to_multiset, run_duckdb_sql, collect_tuples, write_tables


def get_exact_results(data_dir, query):
    return collect_tuples(
        run_duckdb_sql(data_dir, f"WITH {DENORMALIZED_FACTS} {query}")
    )


def test_approx_cardinalities_are_within_tolerance(run, data_dir):
    ((row_count, *distinct_counts),) = get_exact_results(
        data_dir,
        """SELECT count(*), count(DISTINCT transaction_id), count(DISTINCT customer_id),
            count(DISTINCT product_category), count(DISTINCT (customer_id, gender, age))
        FROM staged_transactions""",
    )
    items = ["transaction_id", "customer_id", "product_category", "customer_member"]
    assert collect_tuples(run(quality.approx_cardinality_check)) == [
        (item, row_count, pytest.approx(count, rel=0.05, abs=2))
        for item, count in zip(items, distinct_counts)
    ]


def test_finds_heavy_hitter_customers(run, data_dir):
    query = "SELECT customer_id, count(*) FROM staged_transactions GROUP BY 1"
    counts = dict(get_exact_results(data_dir, query))
    counts.pop(None, None)
    row_count = sum(counts.values())
    heavy_hitters = collect_tuples(run(quality.approx_heavy_customers))
    assert {
        customer_id
        for customer_id, count in counts.items()
        if count >= row_count / 1000
    } <= {r[0] for r in heavy_hitters}
    for customer_id, estimate, total in heavy_hitters:
        assert counts[customer_id] >= row_count / 2000
        assert (estimate, total) == (
            pytest.approx(counts[customer_id], abs=ceil(row_count / 2000)),
            row_count,
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    frequent_df = find_frequent_values(
        spark.range(300_000, numPartitions=3).selectExpr(value_expr), "value", 0.01
    )
    assert collect_tuples(frequent_df) == [(-1, pytest.approx(3000, abs=750), 300_000)]


def test_loaded_id_check_has_no_false_negatives(run, data_dir):
    expected = get_exact_results(
        data_dir,
        """SELECT transaction_id, count(*), transaction_id IN (SELECT transaction_id FROM facts)
        FROM staged_transactions WHERE transaction_id IS NOT NULL GROUP BY 1""",
    )
    actual = collect_tuples(run(quality.approx_loaded_screen))
    assert to_multiset([row[:2] for row in actual]) == to_multiset(
        [row[:2] for row in expected]
    )
    stored_ids, flagged_ids = (
        {transaction_id for transaction_id, _, flag in rows if flag}
        for rows in (expected, actual)
    )
    assert stored_ids <= flagged_ids
    assert len(flagged_ids - stored_ids) <= 0.02 * (len(expected) - len(stored_ids)) + 5


def test_amount_quantiles_are_within_rank_error(run, data_dir):
    amounts = dict(
        get_exact_results(
            data_dir,
            """SELECT product_category, list_sort(list(total_amount)) FROM facts
            WHERE product_category IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1""",
        )
    )
    estimates = collect_tuples(run(reports.approx_amount_quantiles))
    assert len(estimates) == 6 * len(amounts)
    for category, percentile, count, amount in estimates:
        assert count == len(amounts[category])
        assert (
            bisect_left(amounts[category], amount)
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            bisect_right(amounts[category], amount)
            >= (percentile / 100 - 0.002) * count - 1
        )


def test_customer_reach_is_within_tolerance(run, data_dir):
    expected = get_exact_results(
        data_dir,
        """SELECT CASE WHEN m IS NOT NULL THEN 'month_category'
                WHEN c IS NOT NULL THEN 'year_category' ELSE 'year' END,
            coalesce(m, y)::DATE, c, count(*), count(DISTINCT customer_id)
        FROM (SELECT date_trunc('year', full_date) AS y, date_trunc('month', full_date) AS m,
            product_category AS c, customer_id FROM facts)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY y, ROLLUP (c, m)""",
    )
    estimates = collect_tuples(run(reports.approx_customer_reach))
    assert {row[:4]: row[4] for row in estimates} == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in expected
    }


def test_audit_sample_is_stratified_by_category(run, data_dir):
    facts = get_exact_results(
        data_dir,
        """SELECT sales_key, transaction_id, product_category, total_amount,
            count(*) OVER (PARTITION BY product_category) AS n, (n + 99) // 100 FROM facts""",
    )
    sample = collect_tuples(run(quality.audit_sample))
    assert to_multiset(sample) <= to_multiset(facts)
    assert to_multiset([row[2] for row in sample]) == {row[2]: row[5] for row in facts}


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("first_match", [0, 997])
def test_star_sample_finds_trailing_matches_without_broadcast(
    spark, tmp_path, first_match
):
    data_dir = write_tables(
        tmp_path,
        stored_fact_sales=[
            (key, None, int(key >= first_match), 1, 1) for key in range(1000)
        ],
        **{f"stored_dim_{name}": [(1,)] for name in ("customer", "product", "date")},
    )
    keys = {row.sales_key for row in quality.star_sample(spark, data_dir).collect()}
    assert min(keys) >= first_match
    assert len(keys) == min(5, 1000 - first_match)


def test_previews_return_source_rows_up_to_limit(run, data_dir):
    columns = "sales_key, full_date, customer_id, product_category, total_amount"
    for job, limit, query in (
        (
            quality.staging_preview,
            10,
            "SELECT * EXCLUDE (received_at) FROM staged_transactions",
        ),
        (quality.star_sample, 5, f"SELECT {columns} FROM ({FLAT_SALES})"),
    ):
        preview_rows = to_multiset(run(job))
        source_rows = to_multiset(get_exact_results(data_dir, query))
        assert preview_rows <= source_rows
        assert preview_rows.total() == min(limit, source_rows.total())
