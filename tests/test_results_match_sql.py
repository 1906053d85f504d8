"""Test that deterministic jobs match their DuckDB SQL on realistic, edge-case and empty data."""

from datetime import date

import pytest
from starmart.plans import (
    archive,
    summary,
)
from starmart.reports import duckdb_sql as reports_sql
from starmart.reports import jobs as reports
from tests.support import assert_matches_sql, write_tables


def test_category_pairs_match_sql_with_hundreds_of_categories(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_dim_product=[(key, f"category {key}") for key in range(400)],
        stored_dim_customer=[(key, f"customer {key}") for key in range(31)],
        stored_dim_date=[(1, date(2024, 1, 1))],
        stored_fact_sales=[(key, None, key % 31, key % 400, 1) for key in range(900)],
    )
    pairs_df = reports.category_pairs(spark, data_dir)
    assert_matches_sql(pairs_df, data_dir, reports_sql.CATEGORY_PAIRS)
