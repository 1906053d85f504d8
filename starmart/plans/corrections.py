"""Reprocessing corrected rejects into an already populated staging table and star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from starmart.operators.joins import lookup_join
from starmart.operators.sequences import get_high_water_mark
from starmart.plans.incremental import split_loadable
from starmart.plans.scripted import VALIDATION_REPORT
from starmart.plans.staging import REJECTS, append_lines, write_rejects
from starmart.plans.star_build import (
    append_to_star,
    build_star,
    enrich_facts,
    verify_keys,
)
from starmart.retail import (
    CUSTOMER,
    FACT,
    MEASURES,
    PRODUCT,
    STAGING,
    WIDE_LAYOUT,
    WIDE_STAR,
)
from starmart.session import run_in_parallel
from starmart.sources.datasets import read_table
from starmart.sources.positional_csv import LOADED, SKIPPED, check_lines, rejected_lines
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Snapshot, Warehouse

UNUSED_CORRECTIONS = "unused_corrections"

_LINE_KEY = ["file_name", "line_no"]
_FIRST_LOAD_PROPERTY = "first_load.last_sales_key"


def reload_corrections(warehouse: Warehouse, corrections: DataFrame) -> Snapshot:
    """Stage the earliest valid correction for each rejected line, and append a fact if loadable.

    `corrections` has file_name, line_no, round_no and line_text. Corrected lines are removed from
    the rejects in the same transaction, so they cannot be loaded twice. Existing facts and keys
    are unchanged.

    UNUSED_CORRECTIONS is overwritten with the unapplied corrections and their cause:
    'not_rejected', 'blank', the invalid field, or 'superseded' by an earlier correction.
    """
    with warehouse.change() as txn:
        rejects = txn.table(REJECTS)
        validated = materialize(
            _validate_corrections(corrections, rejects), "corrections"
        )
        accepted = validated.filter("cause IS NULL")
        unused = validated.filter("cause IS NOT NULL").select(
            *corrections.columns, "cause"
        )
        staged = txn.append(STAGING, accepted.select("file_name", *WIDE_LAYOUT.columns))
        loadable, _ = split_loadable(staged, require_id=False)
        run_in_parallel(
            txn.spark,
            lambda: append_to_star(txn, loadable, WIDE_STAR),
            lambda: write_rejects(txn, rejects.join(accepted, _LINE_KEY, "anti")),
            lambda: txn.replace(UNUSED_CORRECTIONS, unused),
        )
        verify_keys(txn, WIDE_STAR)
        txn.drop(VALIDATION_REPORT)
    return warehouse.snapshot()


def reload_corrected_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the initial feed load if needed, apply the corrections and return all facts."""
    warehouse = Warehouse(spark, target)
    if _FIRST_LOAD_PROPERTY not in warehouse.snapshot().notes:
        with warehouse.change() as txn:
            if STAGING not in txn:
                lines = append_lines(
                    txn, read_table(spark, data_dir, "feed_lines"), WIDE_LAYOUT
                )
                write_rejects(txn, rejected_lines(lines))
                build_star(txn, txn.table(STAGING), WIDE_STAR)
            txn.notes[_FIRST_LOAD_PROPERTY] = get_high_water_mark(
                txn, FACT, WIDE_STAR.fact_key
            )
    snapshot = reload_corrections(
        warehouse, read_table(spark, data_dir, "corrected_lines")
    )
    is_reloaded = (col("sales_key") > snapshot.notes[_FIRST_LOAD_PROPERTY]).alias(
        "reloaded"
    )
    detail_cols = [
        "transaction_id",
        "date_key",
        *CUSTOMER.columns,
        *PRODUCT.columns,
        *MEASURES,
    ]
    facts = enrich_facts(snapshot, snapshot.table(FACT))
    return facts.select("sales_key", is_reloaded, *detail_cols)


def _validate_corrections(corrections: DataFrame, rejects: DataFrame) -> DataFrame:
    """Deduplicate and parse corrections, adding a `cause` that is null for those to be loaded."""
    parsed = materialize(check_lines(corrections.distinct(), WIDE_LAYOUT), "checked")
    sort_key = struct("round_no", "line_text")
    outcome = col("outcome")
    earliest_valid = parsed.groupBy(_LINE_KEY).agg(
        F.min(when(outcome == LOADED, sort_key)).alias("best")
    )
    open_rejects = earliest_valid.join(rejects, _LINE_KEY, "semi").withColumn(
        "is_open", lit(True)
    )
    cause = (
        when(isnull("is_open"), "not_rejected")
        .when(outcome == SKIPPED, "blank")
        .when(outcome != LOADED, col("bad_field"))
        .when(sort_key != col("best"), "superseded")
    )
    return lookup_join(parsed, open_rejects, _LINE_KEY, "left").withColumn(
        "cause", cause
    )
