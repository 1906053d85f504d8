"""Scripted load from positional CSV files into a star schema, committed one stage at a time."""

from __future__ import annotations

from pyspark.sql.functions import isnull

from starmart.errors import LoadRejected
from starmart.functions.dates import parse_date
from starmart.operators.constraints import get_example_violation, require_primary_keys
from starmart.plans.staging import stage_by_position
from starmart.plans.star_build import write_dimensions, write_fact
from starmart.plans.validation import reconcile
from starmart.retail import STAGING, WIDE_LAYOUT, WIDE_STAR
from starmart.session import run_in_parallel
from starmart.sources.warehouse import WriteTransaction, Snapshot, Warehouse

STAGES = ("staging", "dimensions", "fact", "validation")
UNDATED = "undated_transactions"
VALIDATION_REPORT = "validation_report"

_LOCATION_PROPERTY = "scripted_load.location"
_STAGE_PROPERTY = "scripted_load.finished_stage"


def run_scripted_load(
    warehouse: Warehouse,
    location: str,
    stage: str | None = None,
    skip_headers: bool = False,
    max_rejects: int | None = None,
    require_dates: bool = False,
) -> Snapshot:
    """Run all STAGES for the CSV files at `location`, or only `stage`.

    An interrupted load of the same location resumes at its first unfinished stage. Otherwise a new
    load starts, which requires an empty staging table. Later stages overwrite their tables, so
    rerunning one creates no duplicates. Rebuilding the dimensions assigns new keys, so the fact
    table is dropped in the same transaction. Every stage also drops the stale validation report.

    Staged rows without a valid date produce no fact and are copied to the UNDATED table; with
    `require_dates` they fail the dimensions stage instead.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage}; the stages are {', '.join(STAGES)}")
    for stage_name in (
        [stage] if stage else _remaining_stages(warehouse.snapshot(), location)
    ):
        with warehouse.change() as txn:
            txn.drop(VALIDATION_REPORT)
            if stage_name == "staging":
                stage_by_position(txn, location, WIDE_LAYOUT, skip_headers, max_rejects)
                txn.notes[_LOCATION_PROPERTY] = location
            elif stage_name == "dimensions":
                txn.drop(WIDE_STAR.fact_table)
                _build_dimensions(txn, require_dates)
            elif stage_name == "fact":
                fact = write_fact(txn, txn.table(STAGING), WIDE_STAR)
                require_primary_keys({WIDE_STAR.fact_key: fact})
            else:
                txn.replace(VALIDATION_REPORT, reconcile(txn.table(STAGING), txn))
            txn.notes[_STAGE_PROPERTY] = stage_name
    return warehouse.snapshot()


def _remaining_stages(snapshot: Snapshot, location: str) -> tuple[str, ...]:
    finished_stage = snapshot.notes.get(_STAGE_PROPERTY)
    is_same_load = (
        STAGING in snapshot and snapshot.notes.get(_LOCATION_PROPERTY) == location
    )
    if is_same_load and finished_stage in STAGES[:-1]:
        return STAGES[STAGES.index(finished_stage) + 1 :]
    return STAGES


def _build_dimensions(txn: WriteTransaction, require_dates: bool) -> None:
    staging = txn.table(STAGING)
    undated = staging.filter(isnull(parse_date(staging.transaction_date)))
    if require_dates and (violation := get_example_violation(undated)) is not None:
        raise LoadRejected(
            f"{violation.file_name} has the date {violation.transaction_date!r}"
        )
    run_in_parallel(
        txn.spark,
        lambda: write_dimensions(txn, staging, WIDE_STAR.dimensions),
        lambda: txn.replace(UNDATED, undated),
    )
