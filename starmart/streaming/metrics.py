"""Streaming jobs that maintain daily and hourly metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import hour_start
from starmart.functions.measures import total
from starmart.operators.dimensions import with_date_columns
from starmart.operators.joins import lookup_join, prune_lookup_table
from starmart.retail import DATE
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import WriteTransaction, Warehouse
from starmart.streaming.batches import publish_batches, limit_state_partitions

DAILY_REVENUE = "daily_revenue"
LOAD_MONITOR = "load_monitor"


def start_daily_revenue(
    transactions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    late_after_days: int = 7,
) -> StreamingQuery:
    """Maintain on-time and late row counts and revenue per day and category in DAILY_REVENUE.

    There is no watermark, because late rows must be counted. The state and table have one row per
    day and category regardless of input volume, so each batch simply overwrites the table.
    """
    sales_df = with_date_columns(transactions, [DATE]).dropna(
        subset=["full_date", "product_category"]
    )
    is_late = datediff(sales_df.received_at.cast("date"), "full_date") > late_after_days
    agg_exprs = []
    for name, condition in (("on_time", ~is_late), ("late", is_late)):
        agg_exprs.append(count_if(condition).alias(f"{name}_rows"))
        agg_exprs.append(
            total(when(condition, sales_df.total_amount)).alias(f"{name}_revenue")
        )
    daily_df = sales_df.groupBy("full_date", "product_category").agg(*agg_exprs)

    def overwrite_daily_revenue(txn: WriteTransaction, batch_df: DataFrame) -> None:
        txn.replace(DAILY_REVENUE, batch_df)

    with limit_state_partitions(transactions.sparkSession):
        return publish_batches(
            daily_df,
            warehouse,
            DAILY_REVENUE,
            overwrite_daily_revenue,
            interval,
            "complete",
        )


def start_load_monitor(
    transactions: DataFrame,
    warehouse: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Count nulls and unmatched dimension keys per arrival hour in LOAD_MONITOR.

    The dimensions' distinct keys are materialized once at startup. The table has one row per hour
    regardless of input volume, so each batch simply overwrites it.
    """
    customers = materialize(customers.select("customer_id").distinct(), "customers")
    products = materialize(products.select("product_category").distinct(), "categories")

    def merge_hourly_counts(txn: WriteTransaction, batch_df: DataFrame) -> None:
        hourly_df = _count_hourly_issues(batch_df, customers, products)
        if LOAD_MONITOR in txn:
            hourly_df = _sum_hourly_counts(
                txn.table(LOAD_MONITOR).unionByName(hourly_df)
            )
        txn.replace(LOAD_MONITOR, hourly_df)

    return publish_batches(
        transactions, warehouse, LOAD_MONITOR, merge_hourly_counts, interval
    )


def _count_hourly_issues(
    df: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count total rows and rows with each data quality issue per arrival hour."""
    enriched_df = with_date_columns(df, [DATE])
    flags = {
        "row_count": lit(True),
        "no_customer": isnull("customer_id"),
        "no_category": isnull("product_category"),
        "no_date": isnull("full_date"),
    }
    for name, join_key, dimension_df in (
        ("customer", "customer_id", customers),
        ("category", "product_category", products),
    ):
        lookup_df = dimension_df.select(join_key, lit(True).alias(f"known_{name}"))
        lookup_df = prune_lookup_table(lookup_df, df, [join_key])
        enriched_df = lookup_join(
            enriched_df, lookup_df, [join_key], "left", profile=df
        )
        flags[f"unknown_{name}"] = isnotnull(join_key) & isnull(f"known_{name}")
    by_hour = enriched_df.groupBy(hour_start(col("received_at")).alias("hour_start"))
    return by_hour.agg(*(count_if(flag).alias(name) for name, flag in flags.items()))


def _sum_hourly_counts(hourly_df: DataFrame) -> DataFrame:
    count_cols = hourly_df.drop("hour_start").columns
    return hourly_df.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
