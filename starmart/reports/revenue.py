"""Revenue by time, category and customer attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    grouping_id,
    lag,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    pmod,
    try_subtract,
    unix_date,
    when,
    year,
)

from starmart.functions.dates import month_index, month_start, weekday_name
from starmart.functions.measures import to_money, safe_divide, total
from starmart.operators.joins import lookup_join
from starmart.reports.sales import daily_category_sales, sales
from starmart.retail import PRODUCT
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def rollup_by_month(star: SalesStar) -> DataFrame:
    """Roll up fact count, units and revenue by year, month and category, with a grand total."""
    daily_df = daily_category_sales(star).withColumns(
        {"year": year("full_date"), "month": month("full_date")}
    )
    group_cols = ["year", "month", "product_category"]
    agg_exprs = [
        coalesce(F.sum("fact_count"), lit(0)).alias("fact_count"),
        coalesce(F.sum("units"), lit(0)).alias("units"),
        total("revenue").alias("revenue"),
    ]
    level = get(lit(["category", "month", "year", "total"]), bit_count(grouping_id()))
    rollup_df = daily_df.rollup(group_cols).agg(level.alias("level"), *agg_exprs)
    # A rollup of empty input has no grand total row, so union in a placeholder.
    placeholder_df = daily_df.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("level")
    )
    combined_df = rollup_df.unionByName(placeholder_df, allowMissingColumns=True)
    return combined_df.groupBy("level", *group_cols).agg(*agg_exprs)


def cube_by_demographics(star: SalesStar) -> DataFrame:
    """Cube fact count, distinct customers and revenue by gender, age_band and category.

    rolled_up is the grouping ID bitmask (gender = 4, age_band = 2, category = 1), which
    distinguishes subtotals from null attributes. Facts are pre-aggregated by customer and product
    key before the joins and the cube's eightfold row expansion.
    """
    pre_agg_df = star.fact.groupBy("customer_key", "product_key").agg(
        count("*").alias("facts"), F.sum("total_amount").alias("amount")
    )
    group_cols = ["gender", "age_band", "product_category"]
    cube_df = (
        lookup_join(pre_agg_df, star.products, ["product_key"], profile=star.fact)
        .join(star.customers, "customer_key")
        .withColumn("age_band", try_subtract("age", pmod("age", lit(10))))
        .cube(group_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("facts").alias("fact_count"),
            count_distinct("customer_id").alias("customers"),
            total("amount").alias("revenue"),
        )
    )
    return cube_df.select(
        "rolled_up", *group_cols, "fact_count", "customers", "revenue"
    )


def revenue_by_weekday(star: SalesStar) -> DataFrame:
    """Aggregate sales by category and weekday, with average daily revenue and revenue share."""
    weekday = weekday_name("full_date", pad=False).alias("weekday")
    weekday_df = (
        daily_category_sales(star)
        .groupBy("product_category", weekday)
        .agg(
            count("*").alias("trading_days"),
            F.sum("fact_count").alias("fact_count"),
            total("revenue").alias("revenue"),
        )
    )
    category_revenue = F.sum("revenue").over(Window.partitionBy("product_category"))
    return weekday_df.withColumns(
        {
            "revenue_per_day": safe_divide(weekday_df.revenue, weekday_df.trading_days),
            "revenue_share": safe_divide(weekday_df.revenue, category_revenue),
        }
    )


def growth_by_month(star: SalesStar) -> DataFrame:
    """Return monthly revenue per category with prior month, prior year, YoY growth and YTD."""
    monthly_df = (
        daily_category_sales(star)
        .groupBy("product_category", month_start("full_date").alias("month_start"))
        .agg(total("revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("product_category").orderBy(
        month_index("month_start")
    )
    ytd_window = Window.partitionBy("product_category", year("month_start")).orderBy(
        "month_start"
    )
    prior_year = col("previous_year")
    yoy_growth = when(
        prior_year > 0, safe_divide(monthly_df.revenue - prior_year, prior_year)
    )
    return (
        monthly_df.withColumn(
            "previous_month", F.max("revenue").over(month_window.rangeBetween(-1, -1))
        )
        .withColumn(
            "previous_year", F.max("revenue").over(month_window.rangeBetween(-12, -12))
        )
        .withColumn("yearly_growth", yoy_growth)
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )


def trailing_sums(star: SalesStar, window_sizes: Sequence[int] = (7, 28)) -> DataFrame:
    """Return daily and rolling n-calendar-day revenue per category for each date in dim_date."""
    daily_df = materialize(
        daily_category_sales(star).drop("fact_count", "units"), "days"
    )
    calendar_dates = star.dates.agg(collect_set("full_date")).scalar()
    categories_df = daily_df.select("product_category").distinct()
    date_spine_df = categories_df.withColumn("full_date", explode(calendar_dates))
    time_series_df = (
        daily_df.unionByName(date_spine_df, allowMissingColumns=True)
        .repartition("product_category")
        .groupBy("product_category", "full_date")
        .agg(total("revenue").alias("revenue"))
    )
    window = Window.partitionBy("product_category").orderBy(unix_date("full_date"))
    return time_series_df.withColumns(
        {
            f"revenue_{days}d": to_money(
                F.sum("revenue").over(window.rangeBetween(1 - days, 0))
            )
            for days in window_sizes
        }
    )


def find_sales_gaps(star: SalesStar) -> DataFrame:
    """Find date ranges with no fact rows between each category's first and last sales dates."""
    prev_date = lag("full_date").over(
        Window.partitionBy("product_category").orderBy("full_date")
    )
    gaps_df = daily_category_sales(star).select(
        "product_category",
        date_add(prev_date, 1).alias("gap_start"),
        date_sub("full_date", 1).alias("gap_end"),
        (datediff("full_date", prev_date) - 1).alias("gap_days"),
    )
    return gaps_df.filter("gap_days > 0")


def amount_percentiles(
    star: SalesStar, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate total_amount percentiles per category using a mergeable quantile sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("total_amount", probabilities, _QUANTILE_ACCURACY)
    quantiles_df = (
        sales(star, PRODUCT)
        .dropna(subset="total_amount")
        .groupBy("product_category")
        .agg(count("*").alias("value_count"), quantiles.alias("amounts"))
    )
    percentile_entry = explode(map_from_arrays(lit(list(percentiles)), "amounts"))
    exploded_df = quantiles_df.select(
        "*", percentile_entry.alias("percentile", "amount")
    )
    return exploded_df.select("product_category", "percentile", "value_count", "amount")
