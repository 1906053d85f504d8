"""Base views of the sales star schema, shared by the reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from starmart.functions.measures import total
from starmart.operators.facts import join_dimensions
from starmart.operators.sampling import preview
from starmart.retail import CUSTOMER, DATE, MEASURES
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize
from starmart.specs import Dimension

_PREVIEW_OVERSAMPLE_FACTOR = 100


def flatten(star: SalesStar, how: str = "inner") -> DataFrame:
    """Denormalize the fact table, replacing its three foreign keys with dimension columns."""
    dim_tables = star.dimensions
    excluded_cols = {*(dimension.key for dimension in dim_tables), *MEASURES}
    fact_cols = [name for name in star.fact.columns if name not in excluded_cols]
    dim_cols = [name for dimension in dim_tables for name in dimension.columns]
    return join_dimensions(star.fact, dim_tables, how).select(
        *fact_cols, *dim_cols, *MEASURES
    )


def preview_flat(star: SalesStar, num_rows: int) -> DataFrame:
    """Return `num_rows` arbitrary rows of `flatten`, or all rows if there are fewer.

    A shuffle join would shuffle the entire fact table before applying the limit, so this joins a
    small sample first and falls back to the full table only if too few rows match.
    """
    sample_df = materialize(
        preview(star.fact, num_rows * _PREVIEW_OVERSAMPLE_FACTOR), "facts"
    )
    preview_df = materialize(
        preview(flatten(replace(star, fact=sample_df)), num_rows), "preview"
    )
    return (
        preview_df
        if preview_df.count() == num_rows
        else preview(flatten(star), num_rows)
    )


def join_natural_keys(
    star: SalesStar, df: DataFrame, *dimensions: Dimension
) -> DataFrame:
    """Look up natural keys by surrogate key, dropping rows with no match or a null natural key."""
    dim_tables = star.dimensions
    lookups = {
        dim: dim_tables[dim].select(dim.key, *dim.natural_key).dropna()
        for dim in dimensions
    }
    return join_dimensions(df, lookups)


def sales(star: SalesStar, *dimensions: Dimension) -> DataFrame:
    """Return fact rows with the given dimensions' natural keys, dropping rows that lack one."""
    return join_natural_keys(star, star.fact, *dimensions)


def daily_category_sales(star: SalesStar) -> DataFrame:
    """Aggregate fact_count, units and revenue by product_category and full_date.

    Facts are pre-aggregated by date and product key before any join. This bounds the result, and
    any downstream windows, to days x categories rows regardless of the fact table's size.
    """
    pre_agg_df = star.fact.groupBy("date_key", "product_key").agg(
        count("*").alias("fact_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    return (
        pre_agg_df.join(star.dates.select("date_key", "full_date").dropna(), "date_key")
        .join(star.products.dropna(), "product_key")
        .groupBy("product_category", "full_date")
        .agg(
            F.sum("fact_count").alias("fact_count"),
            coalesce(F.sum("units"), lit(0)).alias("units"),
            total("revenue").alias("revenue"),
        )
    )


def daily_customer_revenue(star: SalesStar) -> DataFrame:
    """Aggregate revenue by customer_id and full_date.

    Each customer has at most one row per day, so windows partitioned by customer stay small.
    """
    grouped = sales(star, DATE, CUSTOMER).groupBy("customer_id", "full_date")
    return grouped.agg(F.sum("total_amount").alias("revenue"))
