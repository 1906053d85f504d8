"""Revenue restatements for closed months, caused by late-arriving and amended transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct

from starmart.functions.dates import month_start, parse_date
from starmart.functions.measures import to_money, total
from starmart.operators.versions import get_latest_per_key
from starmart.retail import VERSION_ORDER


def compute_revenue_restatements(staging: DataFrame) -> DataFrame:
    """Return transactions and revenue per sales_month as of every close_month that changed them.

    Each close uses the latest version of a transaction received so far. A version is added once
    and reversed once when superseded, which avoids duplicating transactions for every later close.
    """
    versions = staging.dropna(subset="transaction_id").withColumn(
        "close_month", month_start(col("received_at").cast("date"))
    )
    sales_month = month_start(parse_date(col("transaction_date"))).alias("sales_month")
    previous = lag("version").over(
        Window.partitionBy("transaction_id").orderBy("close_month")
    )
    deltas = (
        get_latest_per_key(versions, ["transaction_id", "close_month"], VERSION_ORDER)
        .withColumn("version", struct(sales_month, "total_amount"))
        .withColumn("earlier", previous)
        .select(
            "close_month", inline(array(_entry("version", 1), _entry("earlier", -1)))
        )
        .dropna(subset="sales_month")
        .groupBy("sales_month", "close_month")
        .agg(
            F.sum("sign").alias("transactions_change"),
            total("amount").alias("revenue_change"),
        )
        .filter("transactions_change != 0 OR revenue_change != 0")
    )
    cumulative_window = Window.partitionBy("sales_month").orderBy("close_month")
    return deltas.select(
        "sales_month",
        "close_month",
        F.sum("transactions_change").over(cumulative_window).alias("transactions"),
        to_money(F.sum("revenue_change").over(cumulative_window)).alias("revenue"),
        "transactions_change",
        "revenue_change",
    )


def _entry(version_col: str, sign: int) -> Column:
    amount = col(f"{version_col}.total_amount") * sign
    return struct(
        f"{version_col}.sales_month", lit(sign).alias("sign"), amount.alias("amount")
    )
