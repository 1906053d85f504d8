"""Forecast daily category revenue as chain-wide sales count times category revenue per sale."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    greatest,
    lit,
    nullif,
    percentile,
    posexplode,
    unix_date,
)

from starmart.functions.measures import to_money
from starmart.models.trade_pace import forecast_sales
from starmart.reports.sales import daily_category_sales
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize

_YIELD_HALF_LIFE_DAYS = 365

# A day at this multiple of the _BUSY_PERCENTILE daily revenue gets half weight, and far larger
# outliers get almost none, so a data entry error cannot dominate the forecast level.
_OUTLIER_BUSY_DAYS = 30
_BUSY_PERCENTILE = 0.9


def backtest_forecast(star: SalesStar, horizon: int = 28) -> DataFrame:
    """Hold out the last `horizon` days and return their forecast and actual revenue."""
    daily_sales = materialize(daily_category_sales(star).drop("units"), "days")
    last_date = daily_sales.agg(F.max("full_date")).first()[0] or date.today()
    forecasts = forecast_revenue(daily_sales, last_date - timedelta(horizon), horizon)
    actual = to_money("revenue").alias("actual_revenue")
    with_actuals = forecasts.join(
        daily_sales, ["product_category", "full_date"], "left"
    )
    return with_actuals.select("product_category", "full_date", actual, "forecast")


def forecast_revenue(daily_sales: DataFrame, origin: date, horizon: int) -> DataFrame:
    """Forecast revenue per category for the `horizon` days after `origin`, using no later data.

    `daily_sales` is the output of `daily_category_sales`. Sales volume is modelled from fact counts
    summed across all categories, which are far less noisy than any single category's revenue.
    Only one aggregated row per trading day is collected to the driver.
    """
    history = _with_day_weights(
        daily_sales.filter(col("full_date") <= lit(origin.isoformat()).cast("date"))
    )
    totals = sorted(
        history.groupBy(unix_date("full_date")).sum("fact_count", "revenue").collect()
    )
    future_dates = np.datetime64(origin) + np.arange(1, horizon + 1)
    epoch_days, sales, revenue = np.array(
        totals or [(future_dates.astype(int)[0] - 1, 1, 0)]
    ).T
    expected = forecast_sales(
        epoch_days.astype(int).astype("M8[D]"), sales, revenue, future_dates
    )

    # Estimate each category's revenue per chain-wide sale, with exponential decay for older days.
    shares = expected / (
        sales @ 0.5 ** ((epoch_days[-1] - epoch_days) / _YIELD_HALF_LIFE_DAYS)
    )
    decay = F.pow(
        0.5, (int(epoch_days[-1]) - unix_date("full_date")) / _YIELD_HALF_LIFE_DAYS
    )
    categories = history.groupBy("product_category").agg(
        greatest(F.sum(col("revenue") * decay), lit(0.0)).alias("revenue")
    )
    exploded = categories.select(
        "*", posexplode(lit(shares.tolist())).alias("days", "share")
    )
    return exploded.select(
        "product_category",
        date_add(lit(str(future_dates[0])).cast("date"), "days").alias("full_date"),
        (col("revenue") * col("share")).alias("forecast"),
    )


def _with_day_weights(history: DataFrame) -> DataFrame:
    """Downweight daily revenue outliers within each category."""
    revenue = col("revenue").cast("double")
    baseline = percentile(nullif(F.abs(revenue), lit(0)), _BUSY_PERCENTILE)
    outlier_score = revenue / (
        baseline.over(Window.partitionBy("product_category")) * _OUTLIER_BUSY_DAYS
    )
    return history.withColumn(
        "revenue", coalesce(revenue / (1 + outlier_score**2), lit(0.0))
    )
