"""Running totals and exact order statistics over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from starmart.functions.measures import log_bucket
from starmart.sources.scratch import materialize

_BLOCK = "_block"
_BLOCKS_PER_LOG_UNIT = 100


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in `totals`.

    Equivalent to a window partitioned by `within` (which must be non-null) and ordered by
    `order_by`, but the rows are range-partitioned and summed in parallel. Range boundaries are
    sampled, so the partitions are materialized before being read twice. Each total also gets an
    `all_<name>` column with its sum over the whole group.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        _BLOCK, spark_partition_id()
    )
    return _sum_by_blocks(materialize(partitioned, "ranges"), order_by, totals, within)


def order_statistics(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    within: Sequence[str],
) -> DataFrame:
    """Compute exact quantiles per group, with one column for each entry in `quantiles`.

    Quantile q is the value at position ceil(q * n) of the group's n sorted values. Values and
    grouping columns must be non-null. Duplicate values are pre-aggregated before the shuffle, then
    accumulated in blocks about 1% wide so that no task sorts an entire group.
    """
    block = log_bucket(value_col, _BLOCKS_PER_LOG_UNIT)
    counts = df.groupBy(*within, value_col).count().withColumn(_BLOCK, block)
    ranked = _sum_by_blocks(counts, [value_col], {"position": col("count")}, within)
    return ranked.groupBy(*within).agg(
        *(
            F.min(when(_reaches_quantile(quantile), col(value_col))).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def _reaches_quantile(quantile: Fraction) -> Column:
    return (
        col("position") * quantile.denominator
        >= col("all_position") * quantile.numerator
    )


def _sum_by_blocks(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str],
) -> DataFrame:
    """Compute running totals block by block. `_BLOCK` must be non-decreasing in sort order.

    A window over the per-block subtotals gives each block's starting offset.
    """
    block_window = Window.partitionBy(*within).orderBy(_BLOCK)
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        df.groupBy(*within, _BLOCK)
        .agg(*(F.sum(amount).alias(name) for name, amount in totals.items()))
        .select(
            *within,
            _BLOCK,
            *(F.sum(name).over(preceding_blocks).alias(name) for name in totals),
            *(F.sum(name).over(all_blocks).alias(f"all_{name}") for name in totals),
        )
    )
    running_window = (
        Window.partitionBy(*within, _BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.sum(amount).over(running_window) + coalesce(name, lit(0))
        for name, amount in totals.items()
    }
    return (
        df.join(block_offsets, [*within, _BLOCK]).withColumns(running_sums).drop(_BLOCK)
    )
