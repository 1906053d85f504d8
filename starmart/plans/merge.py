"""Idempotent upserts of the latest staged values into a star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from starmart.operators.dimensions import with_date_columns
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import append_with_surrogate_keys
from starmart.operators.versions import append_new_rows, get_latest_per_key
from starmart.plans.incremental import split_loadable
from starmart.plans.star_build import append_to_star
from starmart.retail import (
    CUSTOMER,
    CUSTOMER_VERSION_ORDER,
    FACT,
    MEASURES,
    QUARANTINE,
    VERSION_ORDER,
    WIDE_STAR,
)
from starmart.session import run_in_parallel
from starmart.sources.datasets import read_staging, create_working_copy
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import SOURCE_FILE, WriteTransaction


def compare_versions(
    existing: DataFrame, incoming: DataFrame, on: str, values: Sequence[str]
) -> DataFrame:
    """Compare incoming rows with existing rows, adding the columns `is_stored` and `files`.

    `is_stored` flags keys that already exist. If any existing row for a key differs in `values`,
    `files` holds the SOURCE_FILE hashes of all that key's rows; otherwise it is null.

    `incoming` has one row per join key `on`; `existing` has any number, with their SOURCE_FILE. The
    two are unioned and grouped, so skewed keys are partially aggregated before the only shuffle.
    """
    existing_values = struct(*values).alias("stored")
    combined = incoming.select(on, struct("*").alias("version")).unionByName(
        existing.select(on, existing_values, xxhash64(SOURCE_FILE).alias("file")),
        allowMissingColumns=True,
    )
    version = first("version", ignorenulls=True)
    incoming_values = struct(*(version[name].alias(name) for name in values))
    has_changed = (F.min("stored") != incoming_values) | (
        F.max("stored") != incoming_values
    )
    compared = combined.groupBy(on).agg(
        version.alias("version"),
        (count("stored") > 0).alias("is_stored"),
        when(has_changed, collect_set("file")).alias("files"),
    )
    return compared.filter("version IS NOT NULL").select(
        "version.*", "is_stored", "files"
    )


def update_matching(
    txn: WriteTransaction,
    table: str,
    incoming: DataFrame,
    on: str,
    values: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Update the `values` columns of rows that match `incoming`, rewriting only affected files.

    Returns all existing rows with their action, 'updated' or 'kept', and unmatched incoming rows.
    """
    existing = txn.with_source_file(table)
    compared = materialize(compare_versions(existing, incoming, on, values), "versions")
    changes = compared.filter("files IS NOT NULL")
    changes = materialize(
        changes.select(on, struct(*values).alias("new"), "files"), "changes"
    )

    affected_files = changes.select(explode("files").alias("file")).distinct()
    source_files = (
        existing.select(SOURCE_FILE)
        .distinct()
        .withColumn("file", xxhash64(SOURCE_FILE))
    )
    rows_to_rewrite = txn.take_out(
        table, source_files.join(affected_files, "file", "semi")
    )
    merged_values = coalesce("new", struct(*values))
    action = when(merged_values != struct(*values), "updated").otherwise("kept")
    merged = lookup_join(
        rows_to_rewrite, changes.drop("files"), [on], "left"
    ).withColumns({"action": action, **{name: merged_values[name] for name in values}})
    unaffected = txn.table(table).withColumn("action", lit("kept"))
    return (
        unaffected.unionByName(txn.append_annotated(table, merged.drop("new"))),
        compared.filter("NOT is_stored").select(incoming.columns),
    )


def merge_transactions(txn: WriteTransaction, staging: DataFrame) -> DataFrame:
    """Update the measures of changed transactions and insert one fact per new transaction.

    Updated facts keep their keys. Rows without a transaction id, and new transactions without a
    customer, a category or a valid date, are quarantined. Returns all facts with their action.
    """
    latest = get_latest_per_key(
        staging.dropna(subset="transaction_id"), ["transaction_id"], VERSION_ORDER
    )
    incoming = with_date_columns(latest, WIDE_STAR.dimensions)
    existing, unmatched = update_matching(
        txn, FACT, incoming, "transaction_id", MEASURES
    )
    loadable, rejected = split_loadable(unmatched, require_id=True)
    rejected = staging.filter(isnull("transaction_id")).unionByName(rejected)
    inserted, _ = run_in_parallel(
        txn.spark,
        lambda: append_to_star(txn, loadable, WIDE_STAR),
        lambda: append_new_rows(txn, QUARANTINE, rejected),
    )
    return _with_inserted(existing, inserted, "sales_key")


def overwrite_customers(txn: WriteTransaction, staging: DataFrame) -> DataFrame:
    """Overwrite gender and age with the latest values (SCD Type 1), and insert new customers once.

    Returns all members with their action.
    """
    table, key = CUSTOMER.table, CUSTOMER.key
    latest = get_latest_per_key(
        staging.dropna(subset="customer_id"), ["customer_id"], CUSTOMER_VERSION_ORDER
    )
    incoming = latest.select(CUSTOMER.columns)
    existing, unmatched = update_matching(
        txn, table, incoming, "customer_id", CUSTOMER.attributes
    )
    return _with_inserted(
        existing, append_with_surrogate_keys(txn, table, unmatched, key), key
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert staging into a copy of the stored fact table; return every fact with its action."""
    with create_working_copy(spark, data_dir, WIDE_STAR.tables, target).change() as txn:
        merged = merge_transactions(txn, read_staging(spark, data_dir))
    return merged.select(
        "sales_key", "stored_key", "transaction_id", "action", "date_key", *MEASURES
    )


def customer_overwrite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert staging into a copy of the customer dimension; return every member with its action."""
    with create_working_copy(spark, data_dir, [CUSTOMER.table], target).change() as txn:
        merged = overwrite_customers(txn, read_staging(spark, data_dir))
    return merged.select(CUSTOMER.key, "stored_key", *CUSTOMER.columns, "action")


def _with_inserted(existing: DataFrame, inserted: DataFrame, key: str) -> DataFrame:
    return existing.withColumn("stored_key", col(key)).unionByName(
        inserted.withColumn("action", lit("inserted")), allowMissingColumns=True
    )
