"""Helpers that build small tables and compare results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.sources.datasets import SCHEMAS, table_path

TABLE_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
}

CSV_HEADER = (
    "Transaction ID,Date,Customer ID,Gender,Age,Product Category,Quantity,Price per Unit,"
    "Total Amount"
)


def make_staged_row(**changes):
    """Return a valid staged row with optional column overrides."""
    return {
        "transaction_id": "t1",
        "transaction_date": "2024-03-01",
        "customer_id": "A",
        "gender": "Female",
        "age": 30,
        "product_category": "Books",
        "quantity": 1,
        "price_per_unit": Decimal("10.00"),
        "total_amount": Decimal("10.00"),
        "received_at": datetime(2024, 3, 1, 12),
        **changes,
    }


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples using the named input table's schema."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE t ({TABLE_SCHEMAS[table_name].replace('timestamp_ntz', 'timestamp')})"
        )
        schema = connection.sql("FROM t").to_arrow_table().schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def create_staged_df(spark, *rows):
    return create_df(spark, "staged_transactions", rows)


def write_tables(output_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def write_files(output_dir, files):
    """Write text files verbatim from a {relative path: text} mapping and return the directory."""
    for name, text in files.items():
        path = Path(output_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(output_dir)


def run_duckdb_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet files in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def to_multiset(rows):
    """Return a Counter of rows for order-independent comparison."""
    return Counter(rows if isinstance(rows, list) else collect_tuples(rows))


def assert_matches_sql(result, data_dir, sql, ignored_columns=()):
    """Assert that column names, types and rows match DuckDB's, excluding `ignored_columns`.

    Returns the full result as a list of dictionaries.
    """
    result_table = _to_arrow(result)
    actual = result_table.drop_columns(list(ignored_columns))
    expected = run_duckdb_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    return result_table.to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, allowing rounding error only for floats."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert row == expected_row or row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{row} != {expected_row}"


def assert_sequential_keys(rows, key_column, offset=0):
    """Assert that keys are unique, consecutive integers starting at `offset + 1`."""
    assert sorted(row[key_column] for row in rows) == list(
        range(offset + 1, offset + 1 + len(rows))
    )


def assert_one_key_per_member(rows, key_column, *columns):
    pairs = {(row[key_column], tuple(row[name] for name in columns)) for row in rows}
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({member for _, member in pairs})
    )


def job_name(value):
    """Return a job function's name as its pytest ID, or an empty string for other parameters."""
    return getattr(value, "__name__", "")


def _to_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def _get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
