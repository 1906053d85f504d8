"""Resolve natural keys to surrogate keys and join fact tables to their dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import ConstraintViolation
from starmart.functions.dates import date_key
from starmart.functions.predicates import any_null
from starmart.operators.constraints import get_example_violation
from starmart.operators.dimensions import has_calendar_key, with_date_columns
from starmart.operators.joins import fits_broadcast, lookup_join
from starmart.specs import Dimension, Star


class Match(Enum):
    """How staged rows are matched to dimension members."""

    EVERY_MEMBER = "every_member"
    """Match all members by natural key. Each sale of a customer with k members yields k rows."""

    SOLE_MEMBER = "sole_member"
    """Match a single member by natural key. Duplicate natural keys raise an error."""

    EQUAL_MEMBER = "equal_member"
    """Match on all attributes with null-safe equality. Ties go to the lowest surrogate key."""


def is_loadable(star: Star) -> Column:
    """Return a predicate for rows with no null natural keys. Apply after `with_date_columns`."""
    return ~any_null(
        name for dimension in star.dimensions for name in dimension.natural_key
    )


def resolve_facts(
    staging: DataFrame,
    star: Star,
    dimensions: Mapping[Dimension, DataFrame],
    strategy: Match = Match.EVERY_MEMBER,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Build fact rows by resolving dimension keys. The fact's own key is not yet assigned.

    A null natural key matches no member. Such rows are dropped, unless `keep_unmatched` retains
    them with a null foreign key. Measures are copied, never recomputed.
    """
    df = parsed_df = with_date_columns(staging, star.dimensions)
    if not keep_unmatched:
        df = parsed_df.filter(is_loadable(star))
    for dimension in _order_broadcast_first(dimensions):
        if has_calendar_key(dimension):
            df = df.withColumn(dimension.key, date_key(dimension.day_column))
            continue
        candidates = _select_candidate_members(
            dimensions[dimension], dimension, strategy
        )
        df = lookup_join(
            df,
            candidates,
            on=candidates.drop(dimension.key).columns,
            how="left" if keep_unmatched else "inner",
            nulls_equal=strategy is Match.EQUAL_MEMBER and bool(dimension.attributes),
            profile=parsed_df,
        )
    return df.select(*star.kept, *star.dimension_keys, *star.measures)


def join_dimensions(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join dimension attributes onto the facts. An inner join drops null and orphaned keys."""
    df = fact
    for dimension in _order_broadcast_first(dimensions):
        df = lookup_join(df, dimensions[dimension], [dimension.key], how, profile=fact)
    return df


def _order_broadcast_first(
    dimensions: Mapping[Dimension, DataFrame],
) -> list[Dimension]:
    """Order broadcast joins first, since they run in the scan stage and reduce shuffle volume."""
    return sorted(
        dimensions, key=lambda dimension: not fits_broadcast(dimensions[dimension])
    )


def _select_candidate_members(
    table: DataFrame, dimension: Dimension, strategy: Match
) -> DataFrame:
    """Return the join columns and surrogate key of each member eligible for matching."""
    members = table.filter(~any_null(dimension.natural_key))
    if strategy is Match.EQUAL_MEMBER:
        return members.groupBy(dimension.columns).agg(
            F.min(dimension.key).alias(dimension.key)
        )
    if strategy is Match.SOLE_MEMBER:
        duplicate = get_example_violation(
            members.groupBy(*dimension.natural_key).count().filter("count > 1")
        )
        if duplicate is not None:
            raise ConstraintViolation(
                f"{dimension.table} would repeat facts: {duplicate.asDict()}"
            )
    return members.select(*dimension.natural_key, dimension.key)
