"""CSV records whose fields bind by header name. Each file is accepted or refused as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
)

from starmart.functions.csv_fields import Dialect, is_blank
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize
from starmart.sources.typed_records import with_typed_columns
from starmart.specs import Layout

BAD_HEADER = "header"


def parse_file_headers(
    records: DataFrame, layout: Layout, dialect: Dialect
) -> DataFrame:
    """Per file, its header's record number and the position of each of the layout's fields.

    The header is the first record that is not blank, less a byte-order mark. Of equal names the
    last counts. A missing name has a null position, and all have if the quoting is broken.
    """
    first = records.filter(~is_blank(col("record_text"))).groupBy("file_name")
    text = regexp_replace(min_by("record_text", "record_no"), r"\A\ufeff", "")
    headers = first.agg(F.min("record_no").alias("header_no"), text.alias("text"))

    def position(name: Column) -> Column:
        from_end = array_position("backwards", name)
        return when(from_end > 0, size("backwards") - from_end).cast("int")

    backwards = reverse(transform(dialect.split(col("text")), dialect.value))
    return headers.withColumn("backwards", backwards).select(
        "file_name",
        "header_no",
        transform(lit(layout.headers), position).alias("positions"),
    )


def check_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Per record: file_name, record_no, lines, is_data, the typed columns and bad_field.

    Every file is bound by its own header, so column order and extra columns do not matter.
    Headers are joined to the records, which therefore need not be grouped by file.
    """
    dialect = Dialect(layout.separator, layout.quote)
    headers = materialize(parse_file_headers(records, layout, dialect), "headers")
    bound = lookup_join(records, headers, ["file_name"], "left")
    positions = [get("positions", index) for index in range(len(layout.fields))]
    typed = with_typed_columns(bound, "record_text", layout, dialect, positions)

    is_header = col("record_no").eqNullSafe(col("header_no"))
    is_data = ~is_header & ~is_blank(col("record_text"))
    bad_field = when(is_data, col("bad_field")).when(
        is_header & exists("positions", isnull), BAD_HEADER
    )
    return typed.select(
        "file_name",
        "record_no",
        "lines",
        is_data.alias("is_data"),
        *layout.columns,
        bad_field.alias("bad_field"),
    )


def summarise_file_validation(checked: DataFrame) -> DataFrame:
    """Per file, whether it is accepted, the rows that it loads, and its first bad record.

    lines_read and the lines of the longest_record show when stray quotes have swallowed records.
    """
    # Counting per cause first keeps the large aggregation free of text, and so hash-based.
    causes = checked.groupBy("file_name", "bad_field").agg(
        F.min("record_no").alias("record_no"),
        count_if("is_data").alias("rows"),
        F.sum("lines").alias("lines"),
        F.max("lines").alias("longest"),
    )
    bad_record_no = when(isnotnull("bad_field"), col("record_no"))
    accepted = count("bad_field") == 0
    return causes.groupBy("file_name").agg(
        accepted.alias("accepted"),
        when(accepted, F.sum("rows")).otherwise(0).alias("rows_loaded"),
        F.min(bad_record_no).alias("bad_record_no"),
        min_by("bad_field", bad_record_no).alias("bad_field"),
        F.sum("lines").alias("lines_read"),
        F.max("longest").alias("longest_record"),
    )
