"""Report the rows the standard build would drop or duplicate, without building the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, when

from starmart.functions.dates import month_start
from starmart.functions.measures import to_money, total
from starmart.operators.dimensions import extract_members, with_date_columns
from starmart.operators.facts import is_loadable
from starmart.retail import CUSTOMER, DATE, TRANSACTION_COLUMNS, WIDE_STAR


def find_unloadable_rows(staging_df: DataFrame) -> DataFrame:
    """Return the staged rows that produce no fact row, with a flag for each reason."""
    return (
        with_date_columns(staging_df, [DATE])
        .filter(~is_loadable(WIDE_STAR))
        .select(
            *TRANSACTION_COLUMNS,
            isnull("customer_id").alias("no_customer"),
            isnull("product_category").alias("no_category"),
            isnull("full_date").alias("no_date"),
        )
    )


def fanout_by_customer(staging_df: DataFrame) -> DataFrame:
    """Return the extra facts and revenue from join fan-out, per customer with multiple members."""
    member_totals_df = (
        _with_loadable(staging_df.dropna(subset="customer_id"))
        .groupBy(CUSTOMER.columns)
        .agg(
            count("*").alias("rows"),
            count_if("loadable").alias("loadable_rows"),
            F.sum(when(col("loadable"), col("total_amount"))).alias("amount"),
        )
    )
    extra_members = count("*") - 1
    customer_totals_df = member_totals_df.groupBy("customer_id").agg(
        count("*").alias("members"),
        F.sum("rows").alias("staged_rows"),
        (F.sum("loadable_rows") * extra_members).alias("extra_facts"),
        to_money(F.sum("amount") * extra_members).alias("extra_amount"),
    )
    return customer_totals_df.filter("members > 1")


def reconcile_by_month(staging_df: DataFrame) -> DataFrame:
    """Return monthly row counts and amounts that reconcile as staged - lost + extra = fact.

    Rows without a valid date are grouped under a null month.
    """
    member_counts_df = (
        extract_members(staging_df, CUSTOMER).groupBy("customer_id").count()
    )
    customer_months_df = (
        _with_loadable(staging_df)
        .groupBy(
            "customer_id", month_start("full_date").alias("month_start"), "loadable"
        )
        .agg(count("*").alias("rows"), F.sum("total_amount").alias("amount"))
        .join(member_counts_df, "customer_id", "left")
    )
    facts_per_row = when(col("loadable"), col("count")).otherwise(0)
    weights = {
        "staged": lit(1),
        "lost": (~col("loadable")).cast("int"),
        "extra": greatest(facts_per_row - 1, lit(0)),
        "fact": facts_per_row,
    }
    return customer_months_df.groupBy("month_start").agg(
        *(
            F.sum(col("rows") * weight).alias(f"{name}_rows")
            for name, weight in weights.items()
        ),
        *(
            total(col("amount") * weight).alias(f"{name}_amount")
            for name, weight in weights.items()
        ),
    )


def _with_loadable(staging_df: DataFrame) -> DataFrame:
    return with_date_columns(staging_df, [DATE]).withColumn(
        "loadable", is_loadable(WIDE_STAR)
    )
