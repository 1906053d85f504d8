"""Data quality jobs that run against the tables in a data directory.

Jobs that write output take the warehouse directory as `target`; if omitted, a new one is created.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.predicates import any_null
from starmart.operators.constraints import find_key_violations, find_orphans
from starmart.operators.joins import lookup_join
from starmart.operators.sampling import preview, stratified_sample
from starmart.operators.sketches import (
    BloomFilter,
    distinct_sketch,
    estimate_distinct,
    find_frequent_values,
)
from starmart.quality import (
    build_impact,
    deliveries,
    duplicates,
    members,
    staging_audits,
)
from starmart.reports.sales import preview_flat
from starmart.retail import CUSTOMER, STRICT_LAYOUT, TRANSACTION_COLUMNS, WIDE_LAYOUT
from starmart.sources.datasets import read_staging, read_star, read_table
from starmart.sources.warehouse import Warehouse

LOST_TRANSACTIONS = "lost_transactions"
CATEGORY_SPELLINGS = "category_spellings"
LOADED_IDS = "loaded_transaction_ids"


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary staging rows for inspecting a load."""
    return preview(read_staging(spark, data_dir).select(*TRANSACTION_COLUMNS), 10)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each transaction column for nulls, cardinality, skew, width and range."""
    staging = read_staging(spark, data_dir)
    return staging_audits.profile_columns(staging.select(*TRANSACTION_COLUMNS))


def strict_schema_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging values that violate the strict schema."""
    return staging_audits.find_schema_violations(
        read_staging(spark, data_dir), STRICT_LAYOUT
    )


def date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staging date strings that would break a date dimension keyed on the raw string."""
    return staging_audits.audit_date_strings(read_staging(spark, data_dir))


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging rows whose total does not equal quantity times unit price."""
    return staging_audits.find_amount_mismatches(read_staging(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staging unit prices that are outliers within their category."""
    return staging_audits.find_price_outliers(read_staging(spark, data_dir))


def category_spellings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a table that maps each category's spelling variants to a canonical name."""
    mapping = staging_audits.build_canonical_category_map(read_staging(spark, data_dir))
    with Warehouse(spark, target).change() as txn:
        return txn.replace(CATEGORY_SPELLINGS, mapping)


def lost_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine staging rows that cannot be loaded into the fact table, with the reasons."""
    unloadable_rows = build_impact.find_unloadable_rows(read_staging(spark, data_dir))
    with Warehouse(spark, target).change() as txn:
        return txn.replace(LOST_TRANSACTIONS, unloadable_rows)


def customer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join fan-out for customers whose sales the standard build would duplicate."""
    return build_impact.fanout_by_customer(read_staging(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table by month, showing dropped and duplicated rows."""
    return build_impact.reconcile_by_month(read_staging(spark, data_dir))


def feed_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed file's header for columns that a positional load would misalign."""
    return deliveries.check_column_order(
        read_table(spark, data_dir, "feed_lines"), WIDE_LAYOUT
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay in days between sale and arrival in staging, by month."""
    return deliveries.delay_percentiles(read_staging(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed files that were redelivered under a different name."""
    return duplicates.find_duplicate_files(read_table(spark, data_dir, "feed_lines"))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in staging, distinguishing exact duplicates from conflicting versions."""
    return duplicates.find_duplicate_transactions(read_staging(spark, data_dir))


def staging_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging with the stored fact table by transaction before a merge."""
    fact = read_table(spark, data_dir, "stored_fact_sales")
    return duplicates.compare_transactions(read_staging(spark, data_dir), fact)


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked by shared transactions."""
    return duplicates.group_linked_customers(read_staging(spark, data_dir))


def star_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary fact rows joined to their dimensions as a sanity check."""
    columns = [
        "sales_key",
        "full_date",
        "customer_id",
        "product_category",
        "total_amount",
    ]
    return preview_flat(read_star(spark, data_dir), 5).select(columns)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% audit sample of stored fact rows, stratified by category."""
    star = read_star(spark, data_dir)
    facts = lookup_join(star.fact, star.products, ["product_key"], "left").select(
        "sales_key", "transaction_id", "product_category", "total_amount"
    )
    return stratified_sample(facts, "product_category", "sales_key", Fraction(1, 100))


def null_key_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored fact rows in which any dimension key is null."""
    keys = ["date_key", "customer_key", "product_key"]
    fact = read_table(spark, data_dir, "stored_fact_sales")
    return fact.filter(any_null(keys)).select(
        "sales_key", "transaction_id", *keys, "total_amount"
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored fact rows whose date, customer or product key has no parent row."""
    star = read_star(spark, data_dir)
    parent_tables = {
        dimension.key: dim_df for dimension, dim_df in star.dimensions.items()
    }
    return find_orphans(star.fact, parent_tables, "sales_key")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that pending inserts would add to the customer dimension."""
    return find_key_violations(
        "customer_key",
        stored_rows=read_table(spark, data_dir, "stored_dim_customer"),
        insert_rows=read_table(spark, data_dir, "customer_inserts"),
    )


def redundant_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored dimension members that are duplicates or are not referenced by any fact row."""
    star = read_star(spark, data_dir)
    redundant_dfs = (
        members.find_redundant_members(star.fact, dim_df, dimension)
        for dimension, dim_df in star.dimensions.items()
    )
    return reduce(DataFrame.union, redundant_dfs)


def approx_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate staging key cardinalities in one scan to size dimensions and predict fan-out."""
    keys = ("transaction_id", "customer_id", "product_category")
    sketches = {name: distinct_sketch([name]) for name in keys}
    sketches["customer_member"] = distinct_sketch(CUSTOMER.columns, count_nulls=True)
    return estimate_distinct(read_staging(spark, data_dir), sketches)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that account for at least 0.1% of staging rows and would skew a build."""
    return find_frequent_values(
        read_staging(spark, data_dir), "customer_id", share=0.001
    )


def approx_loaded_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save a Bloom filter of loaded transaction IDs and flag staging IDs that are definitely new.

    The filter uses a few bytes per fact row and can be reused later with `BloomFilter.load`.
    """
    fact = read_table(spark, data_dir, "stored_fact_sales")
    with Warehouse(spark, target).change() as txn:
        BloomFilter.of(fact, "transaction_id").save(txn, LOADED_IDS)
    bloom_filter = BloomFilter.load(txn, LOADED_IDS)
    checked_ids = bloom_filter.screen(read_staging(spark, data_dir), "transaction_id")
    return checked_ids.toDF("transaction_id", "staged_rows", "maybe_stored")
