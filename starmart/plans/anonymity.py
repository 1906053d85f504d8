"""Customer anonymisation that preserves sales facts.

Only the star schema is modified, not staging or the source files. The previous customer dimension
stays on disk until the folders listed by `Warehouse.unused_folders` are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, current_date, lit

from starmart.functions.dates import month_index
from starmart.operators.dimensions import UNKNOWN_KEY
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import get_high_water_mark
from starmart.retail import CUSTOMER, DATE, FACT, WIDE_STAR
from starmart.sources.datasets import SalesStar, read_staging, create_working_copy
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import WriteTransaction

_KEY = CUSTOMER.key


def anonymise_customers(txn: WriteTransaction, customers: DataFrame) -> None:
    """Delete all members for `customers` (customer_id) and remap their facts to an anonymous one.

    All of them share one anonymous member, so no individual history remains. Its key is negative,
    so it cannot collide with a customer in the archive either. Only files containing affected
    facts are rewritten, and deleted keys are never reused. Null, duplicate and unknown IDs are
    ignored, so reruns are idempotent.
    """
    members = txn.table(CUSTOMER.table)
    customer_ids = materialize(customers.select("customer_id").distinct(), "ids")
    keys = materialize(
        lookup_join(members, customer_ids, ["customer_id"]).select(_KEY), "keys"
    )
    if keys.isEmpty():
        return
    anonymous_key = _get_anonymous_member_key(members)
    get_high_water_mark(txn, CUSTOMER.table, _KEY)
    txn.replace(
        CUSTOMER.table,
        members.join(keys, _KEY, "anti").filter(col(_KEY) != anonymous_key),
    )
    txn.append(
        CUSTOMER.table,
        txn.spark.range(anonymous_key, anonymous_key + 1, numPartitions=1).toDF(_KEY),
    )

    rows_to_rewrite = txn.take_out(
        FACT, lookup_join(txn.with_source_file(FACT), keys, [_KEY])
    )
    remapped = lookup_join(
        rows_to_rewrite, keys.withColumn("to", lit(anonymous_key)), [_KEY], "left"
    )
    txn.append(FACT, remapped.withColumn(_KEY, coalesce("to", _KEY)).drop("to"))


def find_inactive_customers(
    star: SalesStar, staging: DataFrame, idle_months: int
) -> DataFrame:
    """Return each customer_id whose sales all predate the last `idle_months` calendar months.

    The period ends at the latest month with sales, ignoring future months. Customers with a
    transaction in staging, an undated sale or no sales yet are never considered inactive.
    """
    if idle_months < 1:
        raise ValueError("the idle period is at least one month")
    month = col("month")
    activity_aggs = F.max(month).alias("month"), bool_and("is_dated").alias("is_dated")
    months = star.dates.select(DATE.key, month_index("full_date").alias("month"))
    sales = lookup_join(star.fact.select(_KEY, DATE.key), months, [DATE.key], "left")
    activity = (
        sales.withColumn("is_dated", month.isNotNull())
        .groupBy(_KEY)
        .agg(*activity_aggs)
    )
    activity = materialize(activity, "members")
    latest_month = (
        activity.filter(month <= month_index(current_date())).agg(F.max(month)).scalar()
    )
    return (
        activity.join(star.customers.dropna(subset="customer_id"), _KEY)
        .groupBy("customer_id")
        .agg(*activity_aggs)
        .filter(col("is_dated") & (latest_month - month >= idle_months))
        .join(staging.select("customer_id").distinct(), "customer_id", "anti")
        .select("customer_id")
    )


def anonymise_inactive_customers(
    spark: SparkSession, data_dir: str, target: str | None = None, idle_months: int = 24
) -> DataFrame:
    """Anonymise inactive customers in a copy of the stored star schema and return all facts."""
    with create_working_copy(spark, data_dir, WIDE_STAR.tables, target).change() as txn:
        inactive = find_inactive_customers(
            SalesStar.of(txn), read_staging(spark, data_dir), idle_months
        )
        anonymise_customers(txn, inactive)
    facts = lookup_join(txn.table(FACT), txn.table(CUSTOMER.table), [_KEY], "left")
    return facts.select("sales_key", DATE.key, *CUSTOMER.columns, "total_amount")


def _get_anonymous_member_key(members: DataFrame) -> int:
    """Return `UNKNOWN_KEY`, or the lowest real member's key minus one if that is lower."""
    real_members = members.dropna(how="all", subset=CUSTOMER.columns)
    return min(UNKNOWN_KEY, (real_members.agg(F.min(_KEY)).first()[0] or 0) - 1)
