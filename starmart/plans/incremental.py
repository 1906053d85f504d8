"""Idempotent incremental loads into a star schema. Existing keys never change."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    when,
)

from starmart.operators.constraints import require_primary_keys
from starmart.operators.dimensions import with_date_columns
from starmart.operators.facts import is_loadable
from starmart.operators.joins import fits_broadcast, lookup_join
from starmart.operators.sequences import append_with_surrogate_keys
from starmart.operators.versions import append_new_rows, is_new_batch
from starmart.plans.star_build import (
    append_to_star,
    enrich_facts,
    read_dimensions,
    extend_dimensions,
)
from starmart.retail import (
    CUSTOMER,
    DATE,
    FACT,
    MEASURES,
    PRODUCT,
    QUARANTINE,
    WIDE_STAR,
)
from starmart.session import run_in_parallel
from starmart.sources.datasets import read_staging, read_table, create_working_copy
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import WriteTransaction, Snapshot
from starmart.specs import Dimension


def insert_members(
    txn: WriteTransaction, inserts: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append rows to a dimension, and return them with their origin, 'supplied' or 'generated'.

    Supplied keys are preserved. If a key already exists or is supplied more than once, every insert
    with that key goes to `<dimension>_refused` instead. Rows without a key get surrogate keys above
    the highest existing or accepted key. Replaying an identical batch adds nothing.
    """
    key, table = dimension.key, dimension.table
    if not is_new_batch(txn, table, inserts):
        return _with_origin(txn.scan(table, []), "supplied")
    supplied = inserts.filter(isnotnull(key))
    all_keys = supplied.select(key).union(txn.table(table).select(key))
    duplicate_keys = materialize(
        all_keys.groupBy(key).count().filter("count > 1").select(key), "clashes"
    )
    rejected = lookup_join(supplied, duplicate_keys, [key]).select(inserts.columns)
    accepted, _ = run_in_parallel(
        txn.spark,
        lambda: txn.append(table, lookup_join(supplied, duplicate_keys, [key], "anti")),
        lambda: append_new_rows(txn, f"{table}_refused", rejected),
    )
    keyless = inserts.filter(isnull(key)).drop(key)
    generated = append_with_surrogate_keys(txn, table, keyless, key)
    require_primary_keys({key: txn.table(table)})
    return _with_origin(accepted, "supplied").union(
        _with_origin(generated, "generated")
    )


def unloaded(staging: DataFrame, loaded: DataFrame, reused: bool = False) -> DataFrame:
    """Return the staged rows whose transaction_id is non-null and absent from `loaded`.

    The ids present on both sides are found first, without shuffling full rows. They usually fit in
    a broadcast, so the wide staged rows need no shuffle. If they do not fit and `reused` is set,
    the result is materialized so that the shuffle runs only once.
    """
    rows_with_id = staging.dropna(subset="transaction_id")
    tagged_ids = rows_with_id.select(
        "transaction_id", lit(True).alias("is_staged")
    ).union(loaded.select("transaction_id", lit(False)))
    is_shared = F.min("is_staged") != F.max("is_staged")
    shared_ids = (
        tagged_ids.groupBy("transaction_id")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    shared_ids = materialize(shared_ids.select("transaction_id"), "shared")
    new_rows = lookup_join(rows_with_id, shared_ids, ["transaction_id"], "anti")
    return (
        materialize(new_rows, "unloaded")
        if reused and not fits_broadcast(shared_ids)
        else new_rows
    )


def split_loadable(staging: DataFrame, require_id: bool) -> tuple[DataFrame, DataFrame]:
    """Split staging into loadable rows, with full_date added, and unmodified rejected rows."""
    dated = with_date_columns(staging, WIDE_STAR.dimensions)
    is_valid = is_loadable(WIDE_STAR)
    if require_id:
        is_valid = is_valid & isnotnull("transaction_id")
    return dated.filter(is_valid), dated.filter(~is_valid).drop(DATE.day_column)


def append_new_transactions(txn: WriteTransaction, staging: DataFrame) -> DataFrame:
    """Append one fact per staged row whose transaction is not yet loaded; return the new facts.

    Rows without a transaction id cannot be recognised in a later run, so they are quarantined like
    those without a customer, a category or a valid date.
    """
    new_rows = unloaded(staging, txn.table(FACT), reused=True)
    loadable, _ = split_loadable(new_rows, require_id=True)
    _, rejected = split_loadable(staging, require_id=True)
    appended, _ = run_in_parallel(
        txn.spark,
        lambda: append_to_star(txn, loadable, WIDE_STAR),
        lambda: append_new_rows(txn, QUARANTINE, rejected),
    )
    return appended


def append_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the pending inserts to a copy of the customer dimension, and return all members."""
    with create_working_copy(spark, data_dir, [CUSTOMER.table], target).change() as txn:
        existing = _with_origin(txn.table(CUSTOMER.table), "stored")
        inserted = insert_members(
            txn, read_table(spark, data_dir, "customer_inserts"), CUSTOMER
        )
    given_key = when(col("origin") != "generated", col(CUSTOMER.key)).alias("given_key")
    return existing.union(inserted).select(
        CUSTOMER.key, given_key, "origin", *CUSTOMER.columns
    )


def incremental_dimension_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add newly staged customers, categories and dates to copies of the stored dimensions.

    Returns the members of all three dimensions after the load; stored_key is null for new members.
    """
    dimensions = {"customer": CUSTOMER, "product": PRODUCT, "date": DATE}
    warehouse = create_working_copy(
        spark, data_dir, [dim.table for dim in dimensions.values()], target
    )
    initial_snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        existing = read_dimensions(txn, dimensions.values())
        extend_dimensions(txn, read_staging(spark, data_dir), existing)
    member_dfs = [
        txn.table(dimension.table).select(
            lit(name).alias("dimension"),
            col(dimension.key).alias("member_key"),
            _stored_key(initial_snapshot, dimension).alias("stored_key"),
            *dimension.columns,
        )
        for name, dimension in dimensions.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), member_dfs)


def incremental_fact_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new staged transactions to a copy of the stored star schema; return the new facts."""
    warehouse = create_working_copy(spark, data_dir, WIDE_STAR.tables, target)
    initial_snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        appended = append_new_transactions(txn, read_staging(spark, data_dir))
    return enrich_facts(txn, appended).select(
        "sales_key",
        "transaction_id",
        "date_key",
        _stored_key(initial_snapshot, CUSTOMER).alias("stored_customer_key"),
        _stored_key(initial_snapshot, PRODUCT).alias("stored_product_key"),
        *CUSTOMER.columns,
        *PRODUCT.columns,
        *MEASURES,
    )


def _with_origin(members: DataFrame, origin: str) -> DataFrame:
    return members.withColumn("origin", lit(origin))


def _stored_key(snapshot: Snapshot, dimension: Dimension) -> Column:
    """Return the dimension key if the member exists in `snapshot`, otherwise null.

    Generated keys are greater than all existing keys, so comparing with the maximum is enough. That
    does not hold for date keys, but there are few enough to collect into a set.
    """
    key = col(dimension.key)
    existing = snapshot.table(dimension.table)
    if dimension is DATE:
        return when(array_contains(existing.agg(collect_set(key)).scalar(), key), key)
    return when(key <= existing.agg(F.max(key)).scalar(), key)
