"""Build a star schema from staged rows, as a full or an incremental load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from starmart.errors import ConstraintViolation
from starmart.operators.constraints import require_foreign_keys, require_primary_keys
from starmart.operators.dimensions import (
    UNKNOWN_KEY,
    build_dimension,
    has_calendar_key,
    find_new_members,
    with_unknown_member,
)
from starmart.operators.facts import Match, join_dimensions, resolve_facts
from starmart.operators.joins import prune_lookup_table
from starmart.operators.keys import with_identity, with_unique_key
from starmart.operators.sequences import append_with_surrogate_keys
from starmart.quality.staging_audits import audit_date_strings
from starmart.retail import CUSTOMER, DATE, MEASURES, PRODUCT, WIDE_STAR
from starmart.session import run_in_parallel
from starmart.sources.datasets import read_staging, read_table
from starmart.sources.warehouse import WriteTransaction, Snapshot, Warehouse
from starmart.specs import DateDimension, Dimension, Star

INVALID_DATES = "unusable_date_texts"

# Columns of a sales fact enriched with its customer and product attributes.
ENRICHED_FACT_COLUMNS = (
    "sales_key",
    "transaction_id",
    *WIDE_STAR.dimension_keys,
    *CUSTOMER.columns,
    *PRODUCT.columns,
    *MEASURES,
)

ORDERS_STAR = Star(
    fact_table="fact_orders",
    fact_key=None,
    dimensions=(
        Dimension("dim_order_customer", "customer_key", ("o_custkey",)),
        Dimension("dim_order_state", "state_key", ("o_orderstatus", "o_orderpriority")),
        DateDimension("dim_order_date", "date_key", source="o_orderdate"),
    ),
    measures=("o_totalprice",),
    kept=("o_orderkey",),
)


def write_dimensions(
    txn: WriteTransaction,
    staging_df: DataFrame,
    dimensions: Iterable[Dimension],
    with_unknown: bool = False,
) -> None:
    """Overwrite the dimension tables with the members found in staging.

    `with_unknown` adds the unknown member, which replaces all members with a null natural key.
    """

    def write_dimension(dimension: Dimension) -> None:
        if not with_unknown:
            txn.replace(dimension.table, build_dimension(staging_df, dimension))
            return
        source_df = staging_df
        if not isinstance(dimension, DateDimension):
            source_df = staging_df.dropna(subset=list(dimension.natural_key))
        dim_df = build_dimension(source_df, dimension)
        txn.replace(dimension.table, with_unknown_member(dim_df, dimension))

    run_in_parallel(
        txn.spark, *(partial(write_dimension, dimension) for dimension in dimensions)
    )


def extend_dimensions(
    txn: WriteTransaction,
    staging_df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame | None],
) -> dict[Dimension, DataFrame]:
    """Append staged members missing from `dimensions`, and return the given plus the new members.

    Existing rows and keys are left unchanged.
    """

    def append_new_members(
        dimension: Dimension, existing_df: DataFrame | None
    ) -> DataFrame:
        new_df = find_new_members(staging_df, existing_df, dimension)
        if has_calendar_key(dimension):
            appended_df = txn.append(dimension.table, new_df)
        else:
            appended_df = append_with_surrogate_keys(
                txn, dimension.table, new_df, dimension.key
            )
        return (
            appended_df if existing_df is None else existing_df.unionByName(appended_df)
        )

    extended_dfs = run_in_parallel(
        txn.spark, *(partial(append_new_members, *item) for item in dimensions.items())
    )
    return dict(zip(dimensions, extended_dfs))


def write_fact(
    txn: WriteTransaction,
    staging_df: DataFrame,
    star: Star,
    match: Match = Match.EVERY_MEMBER,
    gapless: bool = True,
) -> DataFrame:
    """Overwrite and return the fact table, resolving foreign keys against the written dimensions.

    Surrogate keys start at 1. Setting `gapless=False` allows gaps and saves one of two writes.
    """
    fact_df = resolve_facts(
        staging_df, star, read_dimensions(txn, star.dimensions), match
    )
    if star.fact_key:
        fact_df = (with_identity if gapless else with_unique_key)(
            fact_df, star.fact_key
        )
    return txn.replace(star.fact_table, fact_df)


def append_to_star(
    txn: WriteTransaction, loadable_df: DataFrame, star: Star
) -> DataFrame:
    """Append new dimension members, then exactly one fact per input row; return the new facts.

    Key constraints are verified for the new facts. A small batch scans each dimension once and
    never scans the existing fact table.
    """

    def read_pruned_dimension(dimension: Dimension) -> DataFrame | None:
        existing_df = txn.get(dimension.table)
        if existing_df is None or isinstance(dimension, DateDimension):
            return existing_df
        return prune_lookup_table(existing_df, loadable_df, dimension.natural_key)

    dim_dfs = extend_dimensions(
        txn, loadable_df, {dim: read_pruned_dimension(dim) for dim in star.dimensions}
    )
    fact_df = resolve_facts(loadable_df, star, dim_dfs, Match.EQUAL_MEMBER)
    if star.fact_key:
        appended_df = append_with_surrogate_keys(
            txn, star.fact_table, fact_df, star.fact_key
        )
    else:
        appended_df = txn.append(star.fact_table, fact_df)
    _verify_key_constraints(appended_df, dim_dfs, star)
    return appended_df


def build_star(
    txn: WriteTransaction,
    staging_df: DataFrame,
    star: Star,
    match: Match = Match.EVERY_MEMBER,
) -> DataFrame:
    """Overwrite the dimensions, then overwrite and return the fact table."""
    write_dimensions(txn, staging_df, star.dimensions)
    return write_fact(txn, staging_df, star, match)


def build_lossless_star(
    txn: WriteTransaction, staging_df: DataFrame, star: Star
) -> DataFrame:
    """Build a star with exactly one fact per staged row, and reconcile row counts and totals."""
    write_dimensions(txn, staging_df, star.dimensions, with_unknown=True)
    dimensions = read_dimensions(txn, star.dimensions)
    resolved_df = resolve_facts(
        staging_df, star, dimensions, Match.EQUAL_MEMBER, keep_unmatched=True
    )
    resolved_df = resolved_df.fillna(UNKNOWN_KEY, subset=star.dimension_keys)
    keyed_df = (
        with_unique_key(resolved_df, star.fact_key) if star.fact_key else resolved_df
    )
    fact_df = txn.replace(star.fact_table, keyed_df)
    sum_exprs = [
        F.sum(col(name).try_cast("decimal(28,2)")).alias(name) for name in star.measures
    ]
    totals_dfs = [
        df.agg(count("*").alias("rows"), *sum_exprs) for df in (staging_df, fact_df)
    ]
    staging_totals, fact_totals = run_in_parallel(
        txn.spark, *(totals_df.first for totals_df in totals_dfs)
    )
    if staging_totals != fact_totals:
        raise ConstraintViolation(
            f"staging has {staging_totals.asDict()}, the fact {fact_totals.asDict()}"
        )
    return fact_df


def verify_keys(snapshot: Snapshot, star: Star) -> None:
    """Raise if any primary or foreign key constraint of the star schema is violated."""
    _verify_key_constraints(
        snapshot.table(star.fact_table),
        read_dimensions(snapshot, star.dimensions),
        star,
    )


def read_dimensions(
    snapshot: Snapshot, dimensions: Iterable[Dimension]
) -> dict[Dimension, DataFrame]:
    return {dimension: snapshot.table(dimension.table) for dimension in dimensions}


def enrich_facts(snapshot: Snapshot, fact_df: DataFrame) -> DataFrame:
    """Join sales facts to their customer and product attributes."""
    enriched_df = join_dimensions(
        fact_df, read_dimensions(snapshot, (CUSTOMER, PRODUCT))
    )
    return enriched_df.select(*ENRICHED_FACT_COLUMNS)


def build_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the customer dimension: staging's distinct (customer_id, gender, age), keyed from 1."""
    with Warehouse(spark, target).change() as txn:
        return _write_verified_dimension(txn, read_staging(spark, data_dir), CUSTOMER)


def build_dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension: staging's distinct categories, keyed from 1."""
    with Warehouse(spark, target).change() as txn:
        return _write_verified_dimension(txn, read_staging(spark, data_dir), PRODUCT)


def build_dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension from staging's valid dates, and record unparseable date strings."""
    staging_df = read_staging(spark, data_dir)
    invalid_dates_df = (
        audit_date_strings(staging_df).filter(isnull("full_date")).drop("full_date")
    )
    with Warehouse(spark, target).change() as txn:
        dim_date_df, _ = run_in_parallel(
            spark,
            lambda: _write_verified_dimension(txn, staging_df, DATE),
            lambda: txn.replace(INVALID_DATES, invalid_dates_df),
        )
    return dim_date_df


def build_fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the three dimensions and the fact table, and return the enriched facts.

    This is the standard build. A sale fans out to every dimension member with its customer id, and
    is dropped if it lacks a customer, category or valid date; `revenue_bridge` measures both.
    """
    with Warehouse(spark, target).change() as txn:
        fact_df = build_star(txn, read_staging(spark, data_dir), WIDE_STAR)
        require_primary_keys({WIDE_STAR.fact_key: fact_df})
    return enrich_facts(txn, fact_df)


def fact_with_unknown_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a star with one fact per staged sale, mapping missing keys to unknown members."""
    with Warehouse(spark, target).change() as txn:
        fact_df = build_lossless_star(txn, read_staging(spark, data_dir), WIDE_STAR)
    return enrich_facts(txn, fact_df)


def build_star_from_spec(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "orders",
    star: Star = ORDERS_STAR,
) -> DataFrame:
    """Write the given star from any flat table, and return its facts with dimension attributes."""
    with Warehouse(spark, target).change() as txn:
        fact_df = build_star(txn, read_table(spark, data_dir, table), star)
    non_date_dims = [
        dim for dim in star.dimensions if not isinstance(dim, DateDimension)
    ]
    attribute_cols = [name for dimension in non_date_dims for name in dimension.columns]
    enriched_df = join_dimensions(fact_df, read_dimensions(txn, non_date_dims))
    return enriched_df.select(
        *star.kept, *star.dimension_keys, *attribute_cols, *star.measures
    )


def _verify_key_constraints(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame], star: Star
) -> None:
    dims_by_key = {dimension.key: dim_df for dimension, dim_df in dimensions.items()}
    tables_by_key = (
        {**dims_by_key, star.fact_key: fact} if star.fact_key else dims_by_key
    )
    run_in_parallel(
        fact.sparkSession,
        lambda: require_primary_keys(tables_by_key),
        lambda: require_foreign_keys(fact, dims_by_key),
    )


def _write_verified_dimension(
    txn: WriteTransaction, staging_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Overwrite one dimension and verify its primary key.

    Drops any existing fact table, since its foreign keys would be stale.
    """
    txn.drop(WIDE_STAR.fact_table)
    dim_df = txn.replace(dimension.table, build_dimension(staging_df, dimension))
    require_primary_keys({dimension.key: dim_df})
    return dim_df
