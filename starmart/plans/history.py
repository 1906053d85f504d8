"""An SCD Type 2 customer dimension and a point-in-time fact table that references it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from starmart.functions.dates import month_index
from starmart.operators.dimensions import extract_members, with_date_columns
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_unique_key
from starmart.operators.versions import get_latest_per_key
from starmart.retail import CUSTOMER, CUSTOMER_VERSION_ORDER, DATE, MEASURES
from starmart.sources.datasets import read_staging
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse

HISTORY = "dim_customer_history"
POINT_IN_TIME_FACT = "fact_sales_point_in_time"

_CUSTOMER_DAY_KEY = ["customer_id", "full_date"]


def build_customer_history(staging: DataFrame) -> DataFrame:
    """Build one customer version per period in which gender and age stay the same.

    Surrogate keys are generated on evaluation, so write the result only once. The latest row of
    each day determines that day's attributes. valid_to is exclusive, and null for the current
    version. Rows are deduplicated by customer and day before the window, which limits skew to one
    row per calendar day for any customer.
    """
    daily_latest = get_latest_per_key(
        _filter_dated_customer_rows(staging), _CUSTOMER_DAY_KEY, CUSTOMER_VERSION_ORDER
    )
    window = Window.partitionBy("customer_id").orderBy("full_date")
    attributes = struct(*CUSTOMER.attributes)
    flagged = daily_latest.withColumn(
        "unchanged", attributes.eqNullSafe(lag(attributes).over(window))
    )
    versions = flagged.filter(~col("unchanged")).select(
        "customer_id",
        row_number().over(window).alias("version_no"),
        *CUSTOMER.attributes,
        col("full_date").alias("valid_from"),
        lead("full_date").over(window).alias("valid_to"),
    )
    return with_unique_key(
        versions.withColumn("is_current", isnull("valid_to")), CUSTOMER.key
    )


def build_point_in_time_facts(staging: DataFrame, versions: DataFrame) -> DataFrame:
    """Build one fact per sale, keyed to the customer version in effect on the sale date.

    Sales without a customer, a category or a valid date are dropped.

    Most sales match the current version, which is looked up by customer_id. A range join for the
    rest would pair each sale with all versions of its customer. Instead, closed versions are
    bucketed by the sales months they cover, so each sale has at most 31 candidates.
    """
    sales = _filter_dated_customer_rows(staging).dropna(subset="product_category")
    sales = sales.withColumn("month", month_index("full_date"))
    version = struct("valid_from", CUSTOMER.key)
    current_versions = versions.filter("is_current").select(
        "customer_id", version.alias("current")
    )
    sales_months = extract_members(staging, DATE).agg(
        collect_set(month_index("full_date"))
    )
    first_month = month_index("valid_from")
    last_month = month_index(date_sub("valid_to", 1))
    closed_versions = (
        versions.filter("NOT is_current")
        .withColumn("months", sales_months.scalar())
        .withColumn(
            "month",
            explode(F.filter("months", lambda m: m.between(first_month, last_month))),
        )
        .groupBy("customer_id", "month")
        .agg(collect_list(version).alias("closed"))
        .transform(materialize, "closed")
    )
    joined = lookup_join(sales, current_versions, ["customer_id"])
    joined = lookup_join(
        joined, closed_versions, ["customer_id", "month"], "left", profile=sales
    )

    def starts_by_sale_date(candidate: Column) -> Column:
        return candidate.valid_from <= col("full_date")

    current_match = when(starts_by_sale_date(joined.current), joined.current)
    key = current_match.otherwise(array_max(F.filter("closed", starts_by_sale_date)))[
        CUSTOMER.key
    ]
    return joined.select(
        "transaction_id",
        "full_date",
        key.alias(CUSTOMER.key),
        "product_category",
        *MEASURES,
    )


def customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension from the attributes of staged transactions."""
    with Warehouse(spark, target).change() as txn:
        return txn.replace(
            HISTORY, build_customer_history(read_staging(spark, data_dir))
        )


def fact_point_in_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 dimension and its fact table; return each fact with its version."""
    staging = read_staging(spark, data_dir)
    with Warehouse(spark, target).change() as txn:
        versions = txn.replace(HISTORY, build_customer_history(staging))
        fact = txn.replace(
            POINT_IN_TIME_FACT, build_point_in_time_facts(staging, versions)
        )
    version_columns = [CUSTOMER.key, "customer_id", "valid_from", *CUSTOMER.attributes]
    return lookup_join(fact, versions.select(version_columns), [CUSTOMER.key]).select(
        "transaction_id",
        "full_date",
        *version_columns,
        "product_category",
        "total_amount",
    )


def _filter_dated_customer_rows(staging: DataFrame) -> DataFrame:
    return with_date_columns(staging, [DATE]).dropna(subset=_CUSTOMER_DAY_KEY)
