"""Match returns to their original purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, last, struct, when

from starmart.operators.joins import lookup_join
from starmart.reports.sales import flatten
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize

_CUSTOMER_CATEGORY_KEY = ["customer_id", "product_category"]
_CUSTOMER_CATEGORY_DAY_KEY = [*_CUSTOMER_CATEGORY_KEY, "full_date"]


def returns_with_purchases(star: SalesStar) -> DataFrame:
    """Join each return to the customer's latest purchase in that category as of the return date.

    A return is a fact row with a negative quantity. Same-day ties go to the highest sales_key.
    Facts are pre-aggregated by customer, category and day, so each window partition holds at most
    one row per day.
    """
    fact_df = flatten(star, "left")
    quantity = col("quantity")
    purchase = when(quantity > 0, struct("sales_key", "full_date", "price_per_unit"))
    as_of_window = Window.partitionBy(_CUSTOMER_CATEGORY_KEY).orderBy("full_date")
    latest_purchases_df = (
        fact_df.dropna(subset=_CUSTOMER_CATEGORY_DAY_KEY)
        .groupBy(_CUSTOMER_CATEGORY_DAY_KEY)
        .agg(
            F.max(purchase).alias("purchase"), bool_or(quantity < 0).alias("has_return")
        )
        .withColumn("purchase", last("purchase", ignorenulls=True).over(as_of_window))
        .filter("has_return AND purchase IS NOT NULL")
    )
    returns_df = fact_df.filter(quantity < 0)
    price_difference = col("price_per_unit") - col("purchase.price_per_unit")
    return lookup_join(
        returns_df,
        materialize(latest_purchases_df, "purchases"),
        _CUSTOMER_CATEGORY_DAY_KEY,
        "left",
    ).select(
        "sales_key",
        *_CUSTOMER_CATEGORY_KEY,
        col("full_date").alias("return_date"),
        "total_amount",
        col("purchase.sales_key").alias("purchase_key"),
        datediff("full_date", "purchase.full_date").alias("days_since"),
        price_difference.cast("decimal(12,2)").alias("price_difference"),
    )
