"""Checks on incoming data: column order and arrival delay."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    datediff,
    exists,
    forall,
    get,
    isnull,
    lit,
    size,
    when,
)

from starmart.functions.csv_fields import Dialect
from starmart.functions.dates import month_start, parse_date
from starmart.operators.running import order_statistics
from starmart.sources.headed_csv import parse_file_headers
from starmart.specs import Layout

_DELAY_QUANTILES = {
    "median_days": Fraction(1, 2),
    "p95_days": Fraction(95, 100),
    "p99_days": Fraction(99, 100),
    "max_days": Fraction(1),
}


def check_column_order(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Classify each non-blank file's header as 'in_order', 'reordered', 'incomplete' or 'absent'.

    A positional load ignores headers, so a file with two columns of the same type swapped would
    load without any rejects. `misplaced` lists the columns whose header is in an unexpected
    position, even when the header is incomplete.
    """
    records_df = lines_df.withColumnsRenamed(
        {"line_no": "record_no", "line_text": "record_text"}
    )
    dialect = Dialect(layout.separator, layout.quote, skip_spaces=True)
    headers_df = parse_file_headers(records_df, layout, dialect)
    misplaced_cols = F.filter(
        lit(layout.columns), lambda _, index: get("positions", index) != index
    )
    status = (
        when(forall("positions", isnull), "absent")
        .when(exists("positions", isnull), "incomplete")
        .when(size(misplaced_cols) > 0, "reordered")
        .otherwise("in_order")
    )
    return headers_df.select(
        "file_name",
        status.alias("header"),
        array_join(misplaced_cols, ",").alias("misplaced"),
    )


def delay_percentiles(staging_df: DataFrame) -> DataFrame:
    """Return exact percentiles of the days between sale and arrival, per arrival month.

    These show how long late-arriving data keeps changing a day's revenue.
    """
    arrival_date = staging_df.received_at.cast("date")
    delays_df = staging_df.select(
        month_start(arrival_date).alias("month_start"),
        datediff(arrival_date, parse_date(staging_df.transaction_date)).alias("days"),
    )
    return order_statistics(
        delays_df.dropna(), "days", _DELAY_QUANTILES, ["month_start"]
    )
