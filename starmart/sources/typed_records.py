"""Parse raw CSV records into the typed columns of a layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.casts import coerce
from starmart.functions.csv_fields import Dialect
from starmart.specs import Layout

BROKEN_QUOTING = "quoting"


def with_typed_columns(
    records_df: DataFrame,
    text_col: str,
    layout: Layout,
    dialect: Dialect,
    positions: Sequence[Column | int],
) -> DataFrame:
    """Add the layout's columns, parsed from the fields at 0-based `positions`, and bad_field.

    bad_field is null for a valid record. Otherwise it is BROKEN_QUOTING or names the first column
    whose value is invalid or is required but missing. Missing trailing fields are null and
    extra fields are ignored.
    """
    raw_cols = {
        f"_text_{field.column}": dialect.value(get("_fields", position))
        for field, position in zip(layout.fields, positions, strict=True)
    }
    typed_cols = {
        field.column: coerce(col(name), field)
        for name, field in zip(raw_cols, layout.fields)
    }
    typed_df = (
        records_df.withColumn("_fields", dialect.split(col(text_col)))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
    )
    bad_field = when(isnull("_fields"), BROKEN_QUOTING)
    for name, field in zip(raw_cols, layout.fields):
        expects_value = lit(True) if field.required else isnotnull(name)
        bad_field = bad_field.when(expects_value & isnull(field.column), field.column)

    # The one-element generator blocks predicate pushdown. If pushed down, a filter on bad_field
    # would inline the expressions above and split the record again for every field that it tests.
    result = inline(array(struct(*layout.columns, bad_field.alias("bad_field"))))
    return typed_df.select(*records_df.columns, result)
