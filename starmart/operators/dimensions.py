"""Derive dimension members from staging data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    dayofmonth,
    explode,
    lit,
    month,
    year,
)

from starmart.functions.dates import date_key, date_from_key, parse_date, weekday_name
from starmart.operators.keys import with_identity
from starmart.specs import DateDimension, Dimension

UNKNOWN_KEY = -1


def has_calendar_key(dimension: Dimension) -> bool:
    """Return whether the key is derived from the date, so it needs no sequence or lookup."""
    return isinstance(dimension, DateDimension) and dimension.calendar_key


def with_date_columns(staging: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Add each date dimension's date column if it is missing. Invalid dates become null."""
    for dimension in dimensions:
        if isinstance(dimension, DateDimension) and not _has_date_column(
            staging, dimension
        ):
            source_col = col(dimension.source)
            is_string = dict(staging.dtypes)[dimension.source] == "string"
            parsed_date = (
                parse_date(source_col) if is_string else source_col.cast("date")
            )
            staging = staging.withColumn(dimension.day_column, parsed_date)
    return staging


def extract_members(staging: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension's distinct values in `staging`, keeping nulls except in date dimensions.

    Date strings are deduplicated before parsing, and again afterwards to merge different formats
    of the same date.
    """
    if not isinstance(dimension, DateDimension):
        return staging.select(dimension.columns).distinct()
    if _has_date_column(staging, dimension):
        return staging.select(dimension.day_column).dropna().distinct()
    raw_dates = staging.select(dimension.source)
    if raw_dates.dtypes[0][1] == "string":
        raw_dates = raw_dates.distinct()
    dates = with_date_columns(raw_dates, [dimension])
    # A plain filter would be pushed down below the first distinct and parse every staged row.
    non_null_date = explode(array_compact(array(dimension.day_column)))
    return dates.select(non_null_date.alias(dimension.day_column)).distinct()


def build_dimension(staging: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the full dimension table. Generated keys start at 1, ordered by value, nulls last."""
    members = extract_members(staging, dimension)
    if not has_calendar_key(dimension):
        members = with_identity(members, dimension.key, order_by=dimension.columns)
    return with_calendar_columns(members, dimension)


def find_new_members(
    staging: DataFrame, existing: DataFrame | None, dimension: Dimension
) -> DataFrame:
    """Return the members in `staging` but not in `existing`. Only calendar keys are assigned.

    Both sides are unioned and grouped, which takes a single shuffle regardless of duplicates on
    either side.
    """
    if has_calendar_key(dimension):
        dates = with_calendar_columns(extract_members(staging, dimension), dimension)
        return (
            dates if existing is None else dates.join(existing, dimension.key, "anti")
        )
    if isinstance(dimension, DateDimension):
        staging = extract_members(staging, dimension)
    members = staging.select(*dimension.columns, lit(True).alias("_new"))
    if existing is not None:
        members = members.union(existing.select(*dimension.columns, lit(False)))
    grouped = members.groupBy(dimension.columns).agg(bool_and("_new").alias("_new"))
    return with_calendar_columns(grouped.filter("_new").drop("_new"), dimension)


def build_placeholder_members(keys: DataFrame, dimension: Dimension) -> DataFrame:
    """Build placeholder members from keys alone. Valid calendar keys get full date attributes."""
    if not has_calendar_key(dimension):
        return keys
    dates = keys.withColumn(dimension.day_column, date_from_key(col(dimension.key)))
    return with_calendar_columns(dates, replace(dimension, calendar_key=False))


def with_unknown_member(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the unknown member used for missing values: UNKNOWN_KEY with null attributes."""
    unknown = table.sparkSession.range(UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1)
    return table.unionByName(unknown.toDF(dimension.key), allowMissingColumns=True)


def with_calendar_columns(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the date-derived columns to a date dimension. Other dimensions are left unchanged."""
    if not isinstance(dimension, DateDimension):
        return members
    date_col = dimension.day_column
    if dimension.calendar_key:
        members = members.select(date_key(date_col).alias(dimension.key), date_col)
    parts = {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
    }
    if dimension.weekday:
        parts["weekday"] = weekday_name(date_col)
    return members.withColumns(parts)


def _has_date_column(staging: DataFrame, dimension: DateDimension) -> bool:
    return (dimension.day_column, "date") in staging.dtypes
