"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.retail import CUSTOMER, DATE, FACT, PRODUCT, WIDE_LAYOUT
from starmart.sources.warehouse import Snapshot, Warehouse
from starmart.specs import Dimension

SCHEMAS = {
    "staged_transactions": f"{WIDE_LAYOUT.schema}, received_at timestamp_ntz",
    "feed_lines": "file_name string, line_no bigint, line_text string",
    "corrected_lines": "file_name string, line_no bigint, round_no bigint, line_text string",
    "export_records": "file_name string, record_no bigint, record_text string",
    "customer_inserts": "customer_id string, gender string, age bigint, customer_key bigint",
    "stored_fact_sales": (
        "sales_key bigint, transaction_id string, customer_key bigint, product_key bigint, "
        "date_key bigint, quantity bigint, price_per_unit decimal(10,2), total_amount decimal(12,2)"
    ),
    "stored_dim_customer": "customer_key bigint, customer_id string, gender string, age bigint",
    "stored_dim_product": "product_key bigint, product_category string",
    "stored_dim_date": (
        "date_key bigint, full_date date, cal_year int, cal_month int, cal_day int, "
        "weekday_name string"
    ),
}

_WAREHOUSE_DATE_COLUMNS = {
    "cal_year": "year",
    "cal_month": "month",
    "cal_day": "day",
    "weekday_name": "weekday",
}


@dataclass(frozen=True)
class SalesStar:
    """The sales fact table and its three dimension tables, independent of storage."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> SalesStar:
        """Build a SalesStar from a warehouse snapshot."""
        return cls(
            *map(snapshot.table, (FACT, CUSTOMER.table, PRODUCT.table, DATE.table))
        )

    @property
    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {DATE: self.dates, CUSTOMER: self.customers, PRODUCT: self.products}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema, if any, to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged transactions waiting to be loaded."""
    return read_table(spark, data_dir, "staged_transactions")


def read_star(spark: SparkSession, data_dir: str) -> SalesStar:
    """Read the fact and dimension tables written by previous loads."""
    return SalesStar(
        read_table(spark, data_dir, "stored_fact_sales"),
        read_table(spark, data_dir, "stored_dim_customer"),
        read_table(spark, data_dir, "stored_dim_product"),
        _read_dates(spark, data_dir),
    )


def create_working_copy(
    spark: SparkSession, data_dir: str, tables: list[str], target: str | None = None
) -> Warehouse:
    """Shallow-clone the given stored tables into a warehouse that can be modified independently.

    Warehouse files are immutable, so the clone references the source files without copying them.
    Only the small date dimension is rewritten, to rename its columns. Tables already in `target`
    are kept, so a rerun continues from the previous run's state.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.change() as transaction:
        for name in tables:
            if name in transaction:
                continue
            if name == DATE.table:
                transaction.replace(name, _read_dates(spark, data_dir))
            else:
                path = table_path(data_dir, f"stored_{name}")
                transaction.attach(name, SCHEMAS[f"stored_{name}"], [path])
    return warehouse


def _read_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    dates_df = read_table(spark, data_dir, "stored_dim_date")
    return dates_df.withColumnsRenamed(_WAREHOUSE_DATE_COLUMNS)
