"""Column expressions shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

DOCUMENT_KEY = ("doc_id", "text_hash")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def with_row_struct(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return df.select(struct("*").alias("row"), *columns)


def document_key() -> list[Column]:
    """Return the DOCUMENT_KEY columns, which distinguish different texts with the same doc_id."""
    return [col("doc_id"), xxhash64(null_to_empty("text")).alias("text_hash")]


def join_by_document(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join on DOCUMENT_KEY using null-safe equality, so null doc_ids match.

    Only duplicate rows share a join key, and Spark splits the partition if they cause skew.
    """
    right_df = results_df.withColumnsRenamed(
        {name: f"other_{name}" for name in DOCUMENT_KEY}
    )
    conditions = [col(name).eqNullSafe(col(f"other_{name}")) for name in DOCUMENT_KEY]
    return df.join(right_df, conditions, "left").drop(
        *(f"other_{name}" for name in DOCUMENT_KEY)
    )
