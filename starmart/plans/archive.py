"""Archiving old facts to a self-contained star schema, and restoring them.

The archive is a separate warehouse, and the destination is always committed first. A failure
between the two commits leaves the facts in both, and the next run only deletes the source copies.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.errors import ConstraintViolation
from starmart.functions.dates import month_index, month_start
from starmart.functions.measures import total
from starmart.operators.constraints import get_example_violation
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import get_high_water_mark
from starmart.retail import CUSTOMER, DATE, FACT, WIDE_STAR
from starmart.session import run_in_parallel
from starmart.sources.datasets import SalesStar, create_working_copy
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import WriteTransaction, Snapshot, Warehouse
from starmart.specs import Dimension

_KEY = WIDE_STAR.fact_key


def move_to_archive(
    live: Warehouse, archive: Warehouse, retention_months: int = 24
) -> None:
    """Archive facts older than the `retention_months` calendar months ending with the latest sale.

    The archive stores one folder per month, along with the dimension members its facts reference.
    Those members stay in the live warehouse only if still referenced there. Undated facts are not
    archived. Keys are preserved, and archived keys are never reused.
    """
    if retention_months < 1:
        raise ValueError("the retention period is at least one month")
    _move_facts(live, archive, lambda star: _get_expired_dates(star, retention_months))


def restore_from_archive(
    live: Warehouse, archive: Warehouse, first: date, last: date
) -> None:
    """Restore archived facts dated `first` to `last` inclusive, with their members and keys.

    The archive keeps the dimension members it still references. A member that was reloaded since
    being archived ends up under both surrogate keys, each with its own facts.
    """
    if first > last:
        raise ValueError("the period ends before it begins")
    _move_facts(
        archive,
        live,
        lambda star: star.dates.filter(col("full_date").between(first, last)),
    )


def archive_old_facts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retention_months: int = 24,
) -> DataFrame:
    """Archive old facts from a copy of the stored star schema and list live and archived rows.

    The archive warehouse is stored in the `archive` subfolder of the live warehouse.
    """
    live = create_working_copy(spark, data_dir, WIDE_STAR.tables, target)
    archive = Warehouse(spark, f"{live.root}/archive")
    move_to_archive(live, archive, retention_months)
    return _list_rows(live.snapshot(), "live").union(
        _list_rows(archive.snapshot(), "archive")
    )


def _get_expired_dates(star: SalesStar, retention_months: int) -> DataFrame:
    """Return the dates that have facts and precede the retention period."""
    fact_dates = star.dates.join(star.fact.select(DATE.key).distinct(), DATE.key)
    age_months = fact_dates.agg(F.max(month_index("full_date"))).scalar() - month_index(
        "full_date"
    )
    return fact_dates.filter(age_months >= retention_months)


def _move_facts(
    source: Warehouse, target: Warehouse, select_dates: Callable[[SalesStar], DataFrame]
) -> None:
    """Move the facts for the dates that `select_dates` returns from the source date dimension."""
    if source.root == target.root:
        raise ValueError("the archive needs a folder of its own")
    with source.change() as source_txn:
        original = SalesStar.of(source_txn)
        month = month_start("full_date").alias("month_start")
        dates = materialize(select_dates(original).select(DATE.key, month), "days")
        with target.change() as target_txn:
            copied_facts = _copy_missing_rows(
                target_txn, original, lookup_join(original.fact, dates, [DATE.key])
            )

        get_high_water_mark(source_txn, FACT, _KEY)
        affected = lookup_join(source_txn.with_source_file(FACT), dates, [DATE.key])
        rows_to_rewrite = source_txn.take_out(FACT, affected)
        source_txn.append(FACT, lookup_join(rows_to_rewrite, dates, [DATE.key], "anti"))
        run_in_parallel(
            source.spark,
            partial(
                _reconcile,
                original.fact,
                source_txn.table(FACT).unionByName(copied_facts),
            ),
            *(
                partial(_remove_moved_members, source_txn, target_txn, dim)
                for dim in original.dimensions
            ),
        )


def _copy_missing_rows(
    target: WriteTransaction, source: SalesStar, facts: DataFrame
) -> DataFrame:
    """Insert any missing facts and dimension members; return `facts` as stored in the target."""
    if CUSTOMER.table in target:
        _require_matching_customer_keys(source.customers, target.table(CUSTOMER.table))
    target.attach(FACT, source.fact.schema.toDDL(), [])
    existing = target.table(FACT)
    missing = facts.join(existing, _KEY, "anti")
    inserted = target.append_annotated(FACT, missing, split_by="month_start")
    copied_facts = existing.join(facts, _KEY, "semi").unionByName(
        inserted.drop("month_start")
    )

    def copy_members(dimension: Dimension, members: DataFrame) -> None:
        referenced = members.join(
            copied_facts.select(dimension.key).distinct(), dimension.key, "semi"
        )
        if dimension.table in target:
            referenced = referenced.join(
                target.table(dimension.table), dimension.key, "anti"
            )
        target.append(dimension.table, referenced)

    run_in_parallel(
        target.spark,
        *(partial(copy_members, *pair) for pair in source.dimensions.items()),
    )
    return copied_facts


def _require_matching_customer_keys(source_df: DataFrame, target_df: DataFrame) -> None:
    """Raise if a surrogate key identifies different customers in the source and target.

    A rebuild regenerates keys, which would attribute the moved facts to the wrong customers.
    """
    joined = source_df.join(
        target_df.selectExpr(CUSTOMER.key, "customer_id AS other_id"), CUSTOMER.key
    )
    if conflict := get_example_violation(joined.filter("customer_id != other_id")):
        raise ConstraintViolation(
            f"{CUSTOMER.key} {conflict[0]} means another customer in each star"
        )


def _remove_moved_members(
    source: WriteTransaction, target: Snapshot, dimension: Dimension
) -> None:
    table, key = dimension.table, dimension.key
    get_high_water_mark(source, table, key)
    unreferenced = target.table(table).join(
        source.table(FACT).select(key).distinct(), key, "anti"
    )
    source.replace(table, source.table(table).join(unreferenced, key, "anti"))


def _reconcile(before: DataFrame, after: DataFrame) -> None:
    expected, actual = (
        df.agg(count("*"), total("total_amount")).first() for df in (before, after)
    )
    if actual != expected:
        raise ConstraintViolation(
            f"facts and revenue are {tuple(actual)}, not {tuple(expected)}"
        )


def _list_rows(snapshot: Snapshot, store: str) -> DataFrame:
    def label_rows(df: DataFrame, table: str, key: str, *extra_cols: str) -> DataFrame:
        labels = lit(store).alias("store"), lit(table).alias("table_name")
        return df.select(*labels, col(key).alias("row_key"), *extra_cols)

    star = SalesStar.of(snapshot)
    months = star.dates.select(DATE.key, month_start("full_date").alias("month_start"))
    facts = lookup_join(star.fact, months, [DATE.key], "left")
    dfs = [label_rows(facts, FACT, _KEY, "month_start", "total_amount")]
    dfs += [
        label_rows(members, dim.table, dim.key)
        for dim, members in star.dimensions.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
