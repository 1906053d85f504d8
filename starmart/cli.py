"""Load CSV files into a star schema, check it, query it and look after it."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import ConstraintViolation, StarmartError
from starmart.models import jobs as models
from starmart.operators.facts import Match
from starmart.plans import (
    anonymity,
    archive,
    constrained,
    corrections,
    database,
    exports,
    history,
    incremental,
    merge,
    repair,
    staging,
    star_build,
    summary,
    validation,
)
from starmart.plans.refresh import run_full_refresh
from starmart.plans.scripted import STAGES, VALIDATION_REPORT, run_scripted_load
from starmart.quality import jobs as quality
from starmart.reports import jobs as reports
from starmart.reports.sales import preview_flat
from starmart.retail import STAGING
from starmart.session import build_session
from starmart.sources.datasets import SCHEMAS, SalesStar
from starmart.sources.warehouse import Warehouse
from starmart.streaming.loads import start_feed_ingest

_JOB_MODULES = (
    staging,
    star_build,
    validation,
    incremental,
    corrections,
    constrained,
    merge,
    history,
    repair,
    summary,
    archive,
    anonymity,
    exports,
    database,
    quality,
    reports,
    models,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load is refused or a check fails."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in get_job_registry().items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.command(spark, args)
    except StarmartError as error:
        print(f"starmart: {error}", file=sys.stderr)
        return 1
    return 0


def get_job_registry() -> dict[str, Callable[..., DataFrame]]:
    """The jobs that run on a data folder, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild staging and the star from headed CSV files."""
    run_full_refresh(
        Warehouse(spark, args.warehouse),
        args.location,
        match=Match(args.match),
        all_or_nothing=args.all_or_nothing,
    )
    _tables(spark, args)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load positional CSV files in stages, or resume a stopped load."""
    published = run_scripted_load(
        Warehouse(spark, args.warehouse),
        args.location,
        stage=args.stage,
        skip_headers=args.skip_headers,
        max_rejects=args.max_rejects,
        require_dates=args.require_dates,
    )
    if args.stage in (None, STAGES[-1]):
        _show_rows(published.table(VALIDATION_REPORT), args)


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Load corrections of rejected lines, given as Parquet, into staging and the star."""
    lines = spark.read.schema(SCHEMAS["corrected_lines"]).parquet(args.corrections)
    published = corrections.reload_corrections(Warehouse(spark, args.warehouse), lines)
    _show_rows(published.table(corrections.UNUSED_CORRECTIONS), args)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stage each positional CSV file that lands in a folder, once."""
    warehouse = Warehouse(spark, args.warehouse)
    start_feed_ingest(args.location, warehouse, args.interval).awaitTermination()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the star with staging and show five joined facts."""
    published = Warehouse(spark, args.warehouse).snapshot()
    report = validation.reconcile(published.table(STAGING), published).collect()
    for metric, value, ok in report:
        print(
            f"{metric:20}{value!s:>24}  {'' if ok is None else 'ok' if ok else 'DIFFERS'}"
        )
    _show_rows(preview_flat(SalesStar.of(published), 5), args)
    if failed := [row.metric for row in report if row.ok is False]:
        raise ConstraintViolation(
            f"the star differs from staging in {', '.join(failed)}"
        )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move the facts before the retention period into an archive warehouse."""
    live = Warehouse(spark, args.warehouse)
    old = Warehouse(spark, args.archive)
    archive.move_to_archive(live, old, args.months)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Bring the archived facts of a period back."""
    live = Warehouse(spark, args.warehouse)
    old = Warehouse(spark, args.archive)
    archive.restore_from_archive(live, old, args.first_day, args.last_day)


def _anonymise(spark: SparkSession, args: Namespace) -> None:
    """Remove the customers whose ids a text file lists, one per line, and keep their sales."""
    with Warehouse(spark, args.warehouse).change() as draft:
        anonymity.anonymise_customers(
            draft, spark.read.text(args.ids).toDF("customer_id")
        )


def _tables(spark: SparkSession, args: Namespace) -> None:
    """List the tables with their columns and row counts."""
    published = Warehouse(spark, args.warehouse).snapshot()
    if tables := {name: published.table(name) for name in published.tables()}:
        _show_rows(exports.list_tables(tables), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the tables."""
    Warehouse(spark, args.warehouse).snapshot().create_views()
    _show_rows(spark.sql(args.query), args)


def _drop(spark: SparkSession, args: Namespace) -> None:
    """Drop tables, if they exist."""
    with Warehouse(spark, args.warehouse).change() as draft:
        draft.drop(*args.tables)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite tables that many small appends have scattered."""
    with Warehouse(spark, args.warehouse).change() as draft:
        for name in args.tables:
            draft.replace(name, draft.table(name).hint("rebalance"))


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no published table needs any more."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _job(spark: SparkSession, args: Namespace) -> None:
    """Run a named load, check, report or model on the tables of a data folder."""
    job = get_job_registry()[args.name]
    if args.target and "target" not in inspect.signature(job).parameters:
        raise StarmartError(
            f"{args.name} takes no target; use --output to keep its result"
        )
    result = job(
        spark, args.data_dir, **({"target": args.target} if args.target else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_rows(result, args)


def _show_rows(rows: DataFrame, args: Namespace) -> None:
    rows.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], None], *positional: str
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for argument in positional:
            options.add_argument(argument)
        return options

    refresh = add(_refresh, "warehouse", "location")
    refresh.add_argument(
        "--all-or-nothing", action="store_true", help="fail on any refused file"
    )
    refresh.add_argument(
        "--match",
        choices=[match.value for match in Match],
        default=Match.EVERY_MEMBER.value,
        help="which members of a customer a sale points at",
    )
    load = add(_load, "warehouse", "location")
    load.add_argument("--stage", choices=STAGES, help="run only this stage")
    load.add_argument(
        "--skip-headers", action="store_true", help="do not reject header lines"
    )
    load.add_argument(
        "--max-rejects", type=int, help="refuse the load beyond this many rejects"
    )
    load.add_argument(
        "--require-dates", action="store_true", help="fail on any invalid date"
    )
    add(_reload, "warehouse", "corrections")
    watch = add(_watch, "warehouse", "location")
    watch.add_argument(
        "--interval", help='keep running and look this often, as in "1 minute"'
    )
    add(_validate, "warehouse")
    retire = add(_archive, "warehouse", "archive")
    retire.add_argument(
        "--months", type=int, default=24, help="how many months stay live"
    )
    restore = add(_restore, "warehouse", "archive")
    for day in ("first_day", "last_day"):
        restore.add_argument(day, type=date.fromisoformat, help="as in 2024-03-01")
    add(_anonymise, "warehouse", "ids")
    add(_tables, "warehouse")
    add(_sql, "warehouse", "query")
    add(_drop, "warehouse").add_argument("tables", nargs="+")
    add(_compact, "warehouse").add_argument("tables", nargs="+")
    add(_unused, "warehouse")
    commands.add_parser("jobs", help="List the named jobs.").set_defaults(command=None)
    job = add(_job)
    job.add_argument("name", choices=sorted(get_job_registry()), metavar="name")
    job.add_argument("data_dir")
    job.add_argument("--target", help="the folder that the job writes its tables to")
    job.add_argument("--output", help="write the result to this new Parquet folder")
    return parser
