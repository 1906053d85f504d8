"""Maintain a summary by month and category, rewriting only the month partitions that change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions.dates import month_start, parse_date
from starmart.functions.measures import total
from starmart.plans.incremental import unloaded
from starmart.reports.sales import daily_category_sales
from starmart.sources.datasets import SalesStar, read_staging, read_star
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import WriteTransaction, Warehouse

SUMMARY = "monthly_category_summary"

# The partial aggregate computed from the fact table alone.
FACT_SUMMARY = "monthly_category_summary_stored"

_GROUP_KEY = ["month_start", "product_category"]

# The summary is tiny, so write time is dominated by opening one file per month.
_WRITE_PARTITIONS = 8


def summarise_facts(txn: WriteTransaction, star: SalesStar) -> None:
    """Aggregate facts into FACT_SUMMARY, and initialise SUMMARY (partitioned by month) if absent."""
    daily_df = daily_category_sales(star).select(
        month_start("full_date").alias("month_start"),
        "product_category",
        col("fact_count").alias("row_count"),
        lit(0).alias("added_rows"),
        "revenue",
    )
    monthly_df = txn.replace(FACT_SUMMARY, _aggregate_summary(daily_df))
    if SUMMARY not in txn:
        _append_months(txn, monthly_df)


def refresh_summary(
    txn: WriteTransaction, staging_df: DataFrame, fact: DataFrame
) -> None:
    """Refresh the summary from FACT_SUMMARY plus staged transactions not yet in the fact table.

    The staged aggregates are recomputed, and only months whose values changed are rewritten.
    """
    candidates_df = staging_df.select(
        "transaction_id",
        month_start(parse_date(staging_df.transaction_date)).alias("month_start"),
        "product_category",
        col("total_amount").alias("revenue"),
    )
    new_df = unloaded(candidates_df.dropna(subset=_GROUP_KEY), fact).drop(
        "transaction_id"
    )
    new_df = new_df.withColumns({"row_count": lit(1), "added_rows": lit(1)})
    refreshed_df = materialize(
        _aggregate_summary(txn.table(FACT_SUMMARY).unionByName(new_df)), "summary"
    )

    diff_df = (
        refreshed_df.union(txn.table(SUMMARY))
        .groupBy(refreshed_df.columns)
        .count()
        .filter("count = 1")
    )
    changed_months_df = materialize(diff_df.select("month_start").distinct(), "months")
    txn.take_out(
        SUMMARY,
        txn.with_source_file(SUMMARY).join(changed_months_df, "month_start", "semi"),
    )
    _append_months(txn, refreshed_df.join(changed_months_df, "month_start", "semi"))


def summary_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh and return the monthly summary of stored and staged sales."""
    star = read_star(spark, data_dir)
    with Warehouse(spark, target).change() as txn:
        summarise_facts(txn, star)
        refresh_summary(txn, read_staging(spark, data_dir), star.fact)
    return txn.table(SUMMARY)


def _append_months(txn: WriteTransaction, months: DataFrame) -> None:
    txn.append(
        SUMMARY,
        months.repartition(_WRITE_PARTITIONS, "month_start"),
        split_by="month_start",
    )


def _aggregate_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_GROUP_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("added_rows").alias("added_rows"),
        total("revenue").alias("revenue"),
    )
