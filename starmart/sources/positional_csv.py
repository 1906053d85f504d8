"""Parse CSV lines by field position. Each line is loaded or rejected independently."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, row_number, when

from starmart.functions.csv_fields import Dialect, is_blank
from starmart.sources.typed_records import with_typed_columns
from starmart.specs import Layout

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

# The number of rejects per file after which bulk loaders commonly abort.
DEFAULT_REJECT_LIMIT = 50


def check_lines(
    lines_df: DataFrame, layout: Layout, skip_headers: bool = False
) -> DataFrame:
    """Add the typed columns, bad_field and outcome (LOADED, REJECTED or SKIPPED) to each line.

    Leading spaces are trimmed from fields, and blank lines are skipped. Header lines are parsed as
    data and rejected, unless `skip_headers` is set and they match the layout's header names.
    """
    dialect = Dialect(layout.separator, layout.quote, skip_spaces=True)
    typed_df = with_typed_columns(
        lines_df, "line_text", layout, dialect, range(len(layout.fields))
    )
    is_skipped = is_blank(col("line_text"))
    if skip_headers:
        is_skipped = is_skipped | _is_header(col("line_text"), layout)
    outcome = (
        when(is_skipped, SKIPPED).when(isnull("bad_field"), LOADED).otherwise(REJECTED)
    )
    return typed_df.withColumn("outcome", outcome)


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source location and rejection reason."""
    location_cols = [
        name for name in ("file_name", "line_no") if name in validated_df.columns
    ]
    return validated_df.filter(col("outcome") == REJECTED).select(
        *location_cols, "line_text", "bad_field"
    )


def load_summary(
    lines_df: DataFrame,
    is_skipped: Column,
    rejected_df: DataFrame,
    limit: int = DEFAULT_REJECT_LIMIT,
) -> DataFrame:
    """Count the blank, read, loaded and rejected lines in each file.

    limit_line_no is the line on which a loader that tolerates `limit` rejects would have aborted.
    To find it, Spark keeps only the first `limit` + 1 rejects per file in each task.
    """
    line_counts_df = lines_df.groupBy("file_name").agg(
        count_if(is_skipped).alias("blank_lines"),
        count_if(~is_skipped).alias("records_read"),
    )
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    over_limit_df = (
        rejected_df.withColumn("place", row_number().over(file_window))
        .filter(col("place") == limit + 1)
        .select("file_name", col("line_no").alias("limit_line_no"))
    )
    rejected_count = coalesce("count", lit(0))
    return (
        line_counts_df.join(
            rejected_df.groupBy("file_name").count(), "file_name", "left"
        )
        .withColumn("records_loaded", col("records_read") - rejected_count)
        .withColumn("records_rejected", rejected_count)
        .drop("count")
        .join(over_limit_df, "file_name", "left")
    )


def _is_header(text: Column, layout: Layout) -> Column:
    quote = re.escape(layout.quote)
    header_patterns = (
        f" *{quote}?{re.escape(header)}{quote}?" for header in layout.headers
    )
    separator = re.escape(layout.separator)
    return text.rlike(rf"\A\ufeff?{separator.join(header_patterns)}(?:{separator}|\z)")
