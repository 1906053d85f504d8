"""Previews and deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, xxhash64

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

# Buckets use the leading bits of the hash, so the bucket count does not affect the sample.
_BUCKET_BITS = 12


def preview(df: DataFrame, num_rows: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `num_rows` rows. Without `order_by`, take any and stop the scan early."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def stratified_sample(
    df: DataFrame, stratum: str, key: str, fraction: Fraction, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(fraction * n) of each stratum's n rows; add group_rows and sample_rows.

    Rows are selected in hash order of their unique `key`, so the sample is independent of input
    order and partitioning. To avoid sorting an entire stratum, a histogram over hash buckets finds
    the buckets that contribute to the sample, and only their rows are shuffled and ranked.
    """
    key_hash = xxhash64(lit(seed), key)
    bucketed = df.withColumn("_bucket", shiftright(key_hash, 64 - _BUCKET_BITS))

    stratum_window = Window.partitionBy(stratum)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    ceil_numerator = f"(group_rows * {fraction.numerator} + {fraction.denominator - 1})"
    quotas = (
        bucketed.groupBy(stratum, "_bucket")
        .count()
        .withColumn("group_rows", F.sum("count").over(stratum_window))
        .withColumn("sample_rows", expr(f"{ceil_numerator} div {fraction.denominator}"))
        .withColumn("_quota", col("sample_rows") - preceding_count)
        .filter("_quota > 0")
        .drop("count")
    )
    candidates = lookup_join(
        bucketed, materialize(quotas, "quotas"), [stratum, "_bucket"], nulls_equal=True
    )
    bucket_rank = row_number().over(
        Window.partitionBy(stratum, "_bucket").orderBy(key_hash, key)
    )
    ranked = candidates.withColumn("_place", bucket_rank)
    return ranked.filter("_place <= _quota").drop("_bucket", "_place", "_quota")
