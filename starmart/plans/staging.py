"""Load CSV files into the staging table, leniently by position or strictly by header."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starmart.errors import LoadRejected
from starmart.functions.csv_fields import Dialect, is_blank
from starmart.operators.constraints import get_example_violation
from starmart.operators.joins import lookup_join
from starmart.retail import STAGING, STRICT_LAYOUT, WIDE_LAYOUT
from starmart.sources import files
from starmart.sources.datasets import read_table
from starmart.sources.headed_csv import check_records, summarise_file_validation
from starmart.sources.positional_csv import (
    LOADED,
    SKIPPED,
    check_lines,
    load_summary,
    rejected_lines,
)
from starmart.sources.scratch import materialize
from starmart.sources.text_files import number_lines, read_lines, read_records
from starmart.sources.warehouse import WriteTransaction, Warehouse
from starmart.specs import Layout

REJECTS = "load_rejects"
LOAD_LOG = "load_log"
VERDICTS = "load_verdicts"

# Warehouse metadata key for the directory holding the last load's rejected lines as plain text.
REJECT_FOLDER = "reject_folder"

# Records spanning more lines than this are still loaded, but trigger a warning.
_RECORD_LINES_WARNING_THRESHOLD = 100

_log = logging.getLogger(__name__)


def staging_schema(layout: Layout) -> str:
    """Return the staging DDL schema: the source file name followed by the layout's columns."""
    return f"file_name string, {layout.schema}"


def stage_by_position(
    txn: WriteTransaction,
    location: str,
    layout: Layout = WIDE_LAYOUT,
    skip_headers: bool = False,
    max_rejects: int | None = None,
) -> DataFrame:
    """Bulk-load the valid lines of positional CSV files and return the staging table.

    Also writes the rejected lines and the load log. Raises `LoadRejected` if staging is not
    empty, or if more than `max_rejects` lines are rejected.
    """
    if STAGING in txn and not txn.table(STAGING).isEmpty():
        raise LoadRejected(f"{STAGING} already holds rows; drop it before a new load")
    txn.drop(STAGING)
    validated_df = append_lines(
        txn, read_lines(txn.spark, location), layout, skip_headers
    )
    rejects_df = write_rejects(txn, rejected_lines(number_lines(validated_df)))
    if max_rejects is not None and (reject_count := rejects_df.count()) > max_rejects:
        raise LoadRejected(
            f"{reject_count} lines were rejected; the limit is {max_rejects}"
        )
    txn.replace(
        LOAD_LOG, load_summary(validated_df, col("outcome") == SKIPPED, rejects_df)
    )
    return txn.table(STAGING)


def append_lines(
    txn: WriteTransaction,
    lines_df: DataFrame,
    layout: Layout,
    skip_headers: bool = False,
) -> DataFrame:
    """Append valid lines to staging and return the persisted validation results for all lines.

    The text is read and parsed once: a single write partitions the lines by outcome, and the
    partition of loaded lines is attached to staging without being rewritten.
    """
    df = check_lines(lines_df, layout, skip_headers)
    df = df.withColumn("line_text", when(df.outcome != LOADED, df.line_text))
    return _write_and_stage_partition(txn, df, layout, "outcome", LOADED)


def stage_by_header(
    txn: WriteTransaction,
    location: str,
    layout: Layout = STRICT_LAYOUT,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Overwrite staging with the fully valid CSV files, mapping columns by header, and return it.

    Per-file validation results are written to the VERDICTS table. With `all_or_nothing`, a single
    rejected file fails the whole load.
    """
    dialect = Dialect(layout.separator, layout.quote)
    txn.drop(STAGING)
    with read_records(
        txn.spark, location, dialect, layout.max_text_bytes
    ) as records_df:
        validated_df = check_records(records_df, layout)
        validated_df = _write_and_stage_partition(
            txn, validated_df, layout, "is_data", "true"
        )
    results_df = txn.replace(VERDICTS, summarise_file_validation(validated_df))

    rejected_df = results_df.filter(~results_df.accepted)
    if (violation := get_example_violation(rejected_df)) is not None:
        reason = f"{violation.file_name}, line {violation.bad_record_no}: bad {violation.bad_field}"
        if all_or_nothing:
            raise LoadRejected(reason)
        _log.warning(
            "files were refused, see the table %s; the first is %s", VERDICTS, reason
        )
        rejected_files_df = rejected_df.select("file_name")
        affected_df = lookup_join(
            txn.with_source_file(STAGING), rejected_files_df, ["file_name"]
        )
        removed_df = txn.take_out(STAGING, affected_df)
        txn.append(
            STAGING, lookup_join(removed_df, rejected_files_df, ["file_name"], "anti")
        )
    long_records_df = results_df.filter(
        results_df.accepted
        & (results_df.longest_record > _RECORD_LINES_WARNING_THRESHOLD)
    )
    if (violation := get_example_violation(long_records_df)) is not None:
        _log.warning(
            "one record of %s spans %d lines",
            violation.file_name,
            violation.longest_record,
        )
    return txn.table(STAGING)


def write_rejects(txn: WriteTransaction, rejects_df: DataFrame) -> DataFrame:
    """Overwrite the REJECTS table and export the raw rejected lines as text for correction."""
    written_df = txn.replace(REJECTS, rejects_df)
    reject_dir = txn.new_folder("rejected_lines")
    written_df.select("line_text").write.text(reject_dir)
    txn.notes[REJECT_FOLDER] = reject_dir
    return written_df


def load_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every feed line that the bulk load rejects, with its location and reason."""
    validated_df = check_lines(read_table(spark, data_dir, "feed_lines"), WIDE_LAYOUT)
    with Warehouse(spark, target).change() as txn:
        return write_rejects(txn, rejected_lines(validated_df))


def load_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report per feed file how many records the bulk load reads, loads and rejects."""
    lines_df = read_table(spark, data_dir, "feed_lines")
    with Warehouse(spark, target).change() as txn:
        rejects_df = rejected_lines(check_lines(lines_df, WIDE_LAYOUT)).select(
            "file_name", "line_no"
        )
        log_df = load_summary(
            lines_df, is_blank(lines_df.line_text), materialize(rejects_df, "rejects")
        )
        return txn.replace(LOAD_LOG, log_df)


def strict_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file passes strict validation, and where it first fails."""
    records_df = read_table(spark, data_dir, "export_records").withColumn(
        "lines", lit(1)
    )
    return summarise_file_validation(check_records(records_df, STRICT_LAYOUT)).drop(
        "lines_read", "longest_record"
    )


def _write_and_stage_partition(
    txn: WriteTransaction,
    df: DataFrame,
    layout: Layout,
    partition_col: str,
    partition_value: str,
) -> DataFrame:
    """Write partitioned Parquet, attach the given partition to staging, and return all rows."""
    output_dir = txn.new_folder(STAGING)
    df.write.partitionBy(partition_col).parquet(output_dir)
    paths = [
        path
        for path in [f"{output_dir}/{partition_col}={partition_value}"]
        if files.exists(txn.spark, path)
    ]
    txn.attach(STAGING, staging_schema(layout), paths)
    return txn.spark.read.schema(df.schema).parquet(output_dir)
