"""Customer reports. Dimension members that share a customer_id are treated as one customer."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    nullif,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from starmart.functions.dates import month_index, month_start
from starmart.functions.measures import MONEY, safe_divide, total
from starmart.operators.joins import lookup_join
from starmart.operators.running import order_statistics, running_totals
from starmart.operators.sketches import distinct_sketch
from starmart.reports.sales import daily_customer_revenue, join_natural_keys, sales
from starmart.retail import CUSTOMER, DATE, PRODUCT
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize

_QUINTILES = {f"cut_{step}": Fraction(step, 5) for step in range(1, 5)}

# Exclusive cutoffs for classes A and B on the cumulative revenue share of higher-ranked customers.
_CLASS_A_PERCENT = 80
_CLASS_B_PERCENT = 95


def top_customers(star: SalesStar, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by revenue per year and category, breaking ties by customer_id.

    Spark applies the limit in every task before the window shuffle, so no task has to process an
    entire category.
    """
    customer_revenue = (
        sales(star, DATE, PRODUCT, CUSTOMER)
        .groupBy(year("full_date").alias("year"), "product_category", "customer_id")
        .agg(count("*").alias("fact_count"), total("total_amount").alias("revenue"))
    )
    window = Window.partitionBy("year", "product_category")
    rank = row_number().over(window.orderBy(desc("revenue"), "customer_id"))
    top = customer_revenue.withColumn("place", rank).filter(col("place") <= top_n)
    return top.select(
        "year", "product_category", "place", "customer_id", "fact_count", "revenue"
    )


def summarise_customer_lifetimes(star: SalesStar) -> DataFrame:
    """Return one summary row per customer, including the longest purchase gap and top category."""
    with_category = lookup_join(star.fact, star.products, ["product_key"], "left")
    daily_totals = (
        join_natural_keys(star, with_category, DATE, CUSTOMER)
        .groupBy("customer_id", "full_date", "product_category")
        .agg(count("*").alias("facts"), F.sum("total_amount").alias("amount"))
    )
    prev_date = lag("full_date").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    category_fact_count = F.sum("facts").over(
        Window.partitionBy("customer_id", "product_category")
    )
    frequency_order = when(
        isnotnull("product_category"), struct(-col("in_category"), "product_category")
    )
    return (
        daily_totals.withColumn("gap", nullif(datediff("full_date", prev_date), lit(0)))
        .withColumn("in_category", category_fact_count)
        .groupBy("customer_id")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            (count("gap") + 1).alias("purchase_days"),
            F.sum("facts").alias("fact_count"),
            total("amount").alias("revenue"),
            F.max("gap").alias("longest_gap"),
            min_by("product_category", frequency_order).alias("top_category"),
        )
    )


def rfm_measures(star: SalesStar) -> DataFrame:
    """Return recency_days, purchase_days and revenue for each customer.

    Recency is relative to the latest sale date across all customers.
    """
    customers = (
        daily_customer_revenue(star)
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_date"),
            count("*").alias("purchase_days"),
            total("revenue").alias("revenue"),
        )
    )
    customers = materialize(customers, "customers")
    recency = datediff(customers.agg(F.max("last_date")).scalar(), "last_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "purchase_days", "revenue"
    )


def rfm_scores(star: SalesStar) -> DataFrame:
    """Return the RFM measures with quintile scores from 1 (worst) to 5 (best).

    A score is 1 plus the number of quintile cutoffs the customer exceeds, so twelve exact order
    statistics replace three global rankings.
    """
    customers = rfm_measures(star)
    metrics = {
        "r_score": -customers.recency_days,
        "f_score": customers.purchase_days,
        "m_score": customers.revenue,
    }
    wide_df = customers.select(
        *(expr.cast(MONEY).alias(name) for name, expr in metrics.items())
    )
    long_df = wide_df.unpivot([], list(metrics), "score", "merit")
    quintiles = order_statistics(long_df, "merit", _QUINTILES, ["score"]).collect()
    cutoffs = {row.score: [row[name] for name in _QUINTILES] for row in quintiles}
    return customers.withColumns(
        {
            name: sum(
                ((expr > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
                lit(1),
            )
            for name, expr in metrics.items()
        }
    )


def abc_classes(star: SalesStar) -> DataFrame:
    """Rank customers with positive revenue and assign ABC classes.

    The class depends on the cumulative revenue share of all higher-ranked customers.
    """
    member_revenue = star.fact.groupBy("customer_key").agg(
        F.sum("total_amount").alias("amount")
    )
    customers = (
        member_revenue.join(star.customers.dropna(subset="customer_id"), "customer_key")
        .groupBy("customer_id")
        .agg(total("amount").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = running_totals(
        customers,
        order_by=[desc("revenue"), "customer_id"],
        totals={"place": lit(1), "running_revenue": col("revenue")},
    )
    scaled_preceding_revenue = (ranked.running_revenue - ranked.revenue) * 100
    abc_class = (
        when(
            scaled_preceding_revenue < ranked.all_running_revenue * _CLASS_A_PERCENT,
            "A",
        )
        .when(
            scaled_preceding_revenue < ranked.all_running_revenue * _CLASS_B_PERCENT,
            "B",
        )
        .otherwise("C")
        .alias("abc_class")
    )
    return ranked.select(*customers.columns, "place", "running_revenue", abc_class)


def retention_by_cohort(star: SalesStar) -> DataFrame:
    """Return active customers, retention and revenue by first-purchase month and month offset."""
    customer_months = (
        sales(star, DATE, CUSTOMER)
        .groupBy("customer_id", month_start("full_date").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    activity = customer_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), total("amount").alias("revenue")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(activity.active_customers, cohort_size).alias("retention"),
        "revenue",
    )


def active_customers(
    star: SalesStar, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return exact counts of new, daily active and rolling active customers per trading day.

    Each purchase starts an interval that ends by the customer's next purchase. A customer's
    intervals never overlap, so no distinct count is needed. Intervals are pre-aggregated by start
    date and length, and only those counts are exploded over the days they cover.
    """
    max_window_days = max(window_days)
    customer_window = Window.partitionBy("customer_id").orderBy("full_date")
    days_to_next_purchase = datediff(
        lead("full_date").over(customer_window), "full_date"
    )
    intervals = (
        daily_customer_revenue(star)
        .select(
            "full_date",
            least(days_to_next_purchase, lit(max_window_days)).alias("days"),
            (row_number().over(customer_window) == 1).alias("is_new"),
        )
        .groupBy("full_date", "days")
        .agg(count("*").alias("customers"), count_if("is_new").alias("new"))
        .withColumn("days_ago", explode(sequence(lit(0), col("days") - 1)))
    )
    counts = intervals.groupBy(
        date_add("full_date", "days_ago").alias("full_date")
    ).agg(
        F.sum(when(intervals.days_ago == 0, intervals.new)).alias("new_customers"),
        *(
            F.sum(when(intervals.days_ago < days, intervals.customers)).alias(
                f"active_{days}d"
            )
            for days in (1, *window_days)
        ),
    )
    return counts.dropna(subset="active_1d")


def monthly_reach_sketches(star: SalesStar) -> DataFrame:
    """Return the fact count and a fixed-size HLL sketch of customers per month and category."""
    return (
        sales(star, DATE, PRODUCT, CUSTOMER)
        .groupBy(month_start("full_date").alias("month_start"), "product_category")
        .agg(
            count("*").alias("fact_count"),
            distinct_sketch(["customer_id"]).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers from the monthly sketches alone.

    Results are rolled up to the 'month_category', 'year_category' and 'year' levels.
    """
    level = get(
        lit(["month_category", "year_category", "year"]), bit_count(grouping_id())
    )
    rollup = (
        sketches.withColumn("year_start", trunc("month_start", "year"))
        .rollup("year_start", "product_category", "month_start")
        .agg(
            level.alias("level"),
            F.sum("fact_count").alias("fact_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .dropna(subset="level")
    )
    period_start = coalesce("month_start", "year_start").alias("period_start")
    return rollup.select(
        "level", period_start, "product_category", "fact_count", "customers"
    )
