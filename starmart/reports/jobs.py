"""Reporting jobs that run against the star schema stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import baskets, customers, restatements, returns, revenue
from starmart.sources.datasets import read_staging, read_star
from starmart.sources.warehouse import Warehouse

REACH_SKETCHES = "customer_reach_sketches"


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll revenue up from month and category to month, year and grand total."""
    return revenue.rollup_by_month(read_star(spark, data_dir))


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and customers for every combination of gender, age band and category."""
    return revenue.cube_by_demographics(read_star(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's revenue by day of the week."""
    return revenue.revenue_by_weekday(read_star(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue with the previous month and year."""
    return revenue.growth_by_month(read_star(spark, data_dir))


def trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category with trailing 7-day and 28-day sums."""
    return revenue.trailing_sums(read_star(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a category has no fact rows, which may indicate missing loads."""
    return revenue.find_sales_gaps(read_star(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the transaction amount in each category."""
    return revenue.amount_percentiles(read_star(spark, data_dir))


def top_customers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten highest-spending customers per category and year."""
    return customers.top_customers(read_star(spark, data_dir))


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's full purchase history in one row."""
    return customers.summarise_customer_lifetimes(read_star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_star(spark, data_dir))


def customer_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and classify them as A, B or C by cumulative share."""
    return customers.abc_classes(read_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and revenue for monthly cohorts of new customers."""
    return customers.retention_by_cohort(read_star(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new, daily, weekly and monthly active customers per trading day."""
    return customers.active_customers(read_star(spark, data_dir))


def approx_customer_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store monthly customer sketches per category and merge them into yearly estimates."""
    sketches = customers.monthly_reach_sketches(read_star(spark, data_dir))
    with Warehouse(spark, target).change() as txn:
        return customers.estimate_reach(txn.replace(REACH_SKETCHES, sketches))


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-occurrence of categories bought by the same customer on the same day."""
    return baskets.find_same_day_pairs(read_star(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category itemsets with at least 2% support and at least five customers."""
    return baskets.find_frequent_itemsets(read_star(spark, data_dir))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to purchases to detect refunds that are unmatched or exceed the price paid."""
    return returns.returns_with_purchases(read_star(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's staging revenue as of every month-end close that changed it."""
    return restatements.compute_revenue_restatements(read_staging(spark, data_dir))
