"""A star schema that enforces length, precision and key constraints on every insert.

Rows that violate a length, precision or foreign key constraint are written to `<table>_refused`
with the violation. Supplying a duplicate primary key fails the whole transaction.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from starmart.operators.constraints import (
    constraint_name,
    require_primary_keys,
    with_first_violation,
)
from starmart.operators.dimensions import find_new_members
from starmart.operators.facts import Match, resolve_facts
from starmart.operators.sequences import append_with_surrogate_keys
from starmart.operators.versions import is_new_batch
from starmart.plans.incremental import split_loadable
from starmart.retail import (
    CUSTOMER,
    DATE,
    FACT,
    MEASURES,
    PRODUCT,
    QUARANTINE,
    STRICT_LAYOUT,
    STRICT_WIDTHS,
    WIDE_STAR,
)
from starmart.session import run_in_parallel
from starmart.sources.datasets import SalesStar, read_staging, read_star
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import WriteTransaction, Warehouse
from starmart.specs import Dimension

_MEASURE_TYPES = {
    field.column: field.data_type
    for field in STRICT_LAYOUT.fields
    if field.column in MEASURES
}

SCHEMAS = {
    CUSTOMER.table: "customer_key bigint, customer_id string, gender string, age bigint",
    PRODUCT.table: "product_key bigint, product_category string",
    DATE.table: "date_key bigint, full_date date, year int, month int, day int, weekday string",
    FACT: "sales_key bigint, transaction_id string, customer_key bigint, product_key bigint, "
    f"date_key bigint, {', '.join(map(' '.join, _MEASURE_TYPES.items()))}",
}


def offer_members(
    draft: WriteTransaction, dimension: Dimension, members: DataFrame
) -> None:
    """Insert valid dimension members, generating surrogate keys for those without one."""
    _insert_valid_rows(
        draft,
        dimension.table,
        dimension.key,
        with_first_violation(members, STRICT_WIDTHS),
    )


def insert_valid_facts(
    draft: WriteTransaction, facts: DataFrame, need_members: bool = False
) -> DataFrame:
    """Insert valid facts and return every input row with sales_key, given_key and problem.

    Facts without a sales_key get consecutive keys after all existing and accepted ones. Null
    dimension keys are allowed unless `need_members` is set.
    """
    parent_tables = {
        dim.key: table for dim, table in SalesStar.of(draft).dimensions.items()
    }
    validated = with_first_violation(
        facts, STRICT_WIDTHS, _MEASURE_TYPES, parent_tables
    )
    if need_members:
        null_violations = (
            when(isnull(key), constraint_name(key)) for key in parent_tables
        )
        validated = validated.withColumn(
            "problem", coalesce("problem", *null_violations)
        )
    return _insert_valid_rows(draft, FACT, WIDE_STAR.fact_key, validated)


def insert_valid_transactions(draft: WriteTransaction, staging: DataFrame) -> DataFrame:
    """Insert new members, then one fact per loadable staging row using `insert_valid_facts`."""
    loadable, quarantined = split_loadable(staging, require_id=False)
    dimension_loads = (
        partial(
            offer_members,
            draft,
            dimension,
            find_new_members(loadable, existing, dimension),
        )
        for dimension, existing in SalesStar.of(draft).dimensions.items()
    )
    run_in_parallel(
        draft.spark, lambda: draft.append(QUARANTINE, quarantined), *dimension_loads
    )
    members = SalesStar.of(draft).dimensions
    facts = resolve_facts(
        loadable, WIDE_STAR, members, Match.EQUAL_MEMBER, keep_unmatched=True
    )
    return insert_valid_facts(draft, facts, need_members=True)


def constrained_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the stored star schema, then staging, enforcing constraints; return each fact's outcome.

    Input tables already processed for the same `target` are skipped.
    """
    source_star = read_star(spark, data_dir)
    staging = read_staging(spark, data_dir)
    with Warehouse(spark, target).change() as draft:

        def skip_duplicate_batch(table: str, df: DataFrame) -> DataFrame:
            return df if is_new_batch(draft, table, df) else df.limit(0)

        def load_dimension(dimension: Dimension, members: DataFrame) -> None:
            offer_members(
                draft, dimension, skip_duplicate_batch(dimension.table, members)
            )

        for table, schema in SCHEMAS.items():
            draft.attach(table, schema, [])
        run_in_parallel(
            spark,
            *(
                partial(load_dimension, *pair)
                for pair in source_star.dimensions.items()
            ),
        )
        star_outcomes = insert_valid_facts(
            draft, skip_duplicate_batch(FACT, source_star.fact)
        )
        staging_outcomes = insert_valid_transactions(
            draft, skip_duplicate_batch(FACT, staging)
        )
    return star_outcomes.unionByName(staging_outcomes).select(
        "sales_key", "given_key", "problem", "transaction_id", "date_key", *MEASURES
    )


def _insert_valid_rows(
    draft: WriteTransaction, table: str, key: str, df: DataFrame
) -> DataFrame:
    if key not in df.columns:
        df = df.select(lit(None).cast("bigint").alias(key), "*")
    df = materialize(df, "offered")
    valid_rows = df.filter("problem IS NULL").drop("problem")
    rejected_rows, keyed_rows = run_in_parallel(
        draft.spark,
        lambda: draft.append(f"{table}_refused", df.filter("problem IS NOT NULL")),
        lambda: draft.append(table, valid_rows.filter(isnotnull(key))),
    )
    if not keyed_rows.isEmpty():
        require_primary_keys({key: draft.table(table)})
    outcomes = [keyed_rows.withColumn("given_key", col(key))]
    outcomes.append(rejected_rows.withColumnRenamed(key, "given_key"))
    if not (unkeyed_rows := valid_rows.filter(isnull(key)).drop(key)).isEmpty():
        outcomes.append(append_with_surrogate_keys(draft, table, unkeyed_rows, key))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outcomes)
