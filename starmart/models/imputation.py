"""Naive Bayes imputation of product categories from unit price and customer purchase history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    make_dt_interval,
    map_from_entries,
    struct,
    transform,
    zeroifnull,
)

from starmart.functions.measures import log_bucket
from starmart.operators.joins import lookup_join
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialize

# Price buckets are 0.5% wide. A bucket with no training rows falls back to one 40 times as wide.
_BUCKETS_PER_LOG_UNIT = 200
_BUCKETS_PER_WIDE_BUCKET = 40

# Pseudo-count that smooths each customer's purchase counts towards the category priors.
_PREFERENCE_SMOOTHING = 20


def backtest_imputation(staging: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Predict missing categories, plus those in the last `holdout_days` days for evaluation."""
    holdout_interval = make_dt_interval(lit(holdout_days))
    cutoff = staging.agg(
        (F.max("received_at") - holdout_interval).cast("string")
    ).first()[0]
    df = staging.withColumn(
        "held_out", staging.received_at > lit(cutoff).cast("timestamp_ntz")
    )
    needs_prediction = df.held_out | isnull("product_category")
    predictions = predict_categories(
        df.filter(~needs_prediction), df.filter(needs_prediction)
    )
    columns = [
        "transaction_id",
        "received_at",
        "price_per_unit",
        "product_category",
        "held_out",
    ]
    return predictions.select(*columns, "predicted_category")


def predict_categories(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add predicted_category to `df`, using only customer_id and price_per_unit as features.

    Each category in a row's price bucket is scored by its sales count in that bucket, boosted by
    the customer's preference for it relative to the prior. The candidate arrays and preference
    maps hold at most one entry per category.
    """
    prices = (
        _with_price_buckets(train_df)
        .groupBy("band", "wide_band", "product_category")
        .count()
    )
    preferences = (
        train_df.dropna(subset="customer_id")
        .groupBy("customer_id", "product_category")
        .count()
        .groupBy("customer_id")
        .agg(
            map_from_entries(collect_list(struct("product_category", "count"))).alias(
                "own"
            )
        )
    )
    prices, preferences = run_in_parallel(
        df.sparkSession,
        lambda: materialize(prices, "prices"),
        lambda: materialize(preferences, "habits"),
    )
    category_total = F.sum("count").over(Window.partitionBy("product_category"))
    prices = prices.withColumn(
        "prior", category_total / prices.agg(F.sum("count")).scalar()
    )

    bucketed = _with_price_buckets(df)
    joined = lookup_join(bucketed, preferences, ["customer_id"], "left")
    for bucket_col in ("band", "wide_band"):
        bucket_candidates = _aggregate_candidate_categories(
            prices, f"in_{bucket_col}", bucket_col
        )
        joined = lookup_join(
            joined, bucket_candidates, [bucket_col], "left", profile=bucketed
        )

    def sort_key(candidate: Column) -> Column:
        purchase_count = zeroifnull(col("own")[candidate.product_category])
        score = candidate.sales * (
            1 + purchase_count / (_PREFERENCE_SMOOTHING * candidate.prior)
        )
        return struct(-score, candidate.product_category.alias("category"))

    candidates = coalesce(
        "in_band",
        "in_wide_band",
        _aggregate_candidate_categories(prices, "anywhere").scalar(),
    )
    best_category = array_min(transform("candidates", sort_key))["category"]
    candidates_df = joined.withColumn("candidates", candidates)
    return candidates_df.select(*df.columns, best_category.alias("predicted_category"))


def _with_price_buckets(df: DataFrame) -> DataFrame:
    bucket = log_bucket("price_per_unit", _BUCKETS_PER_LOG_UNIT)
    return df.withColumns(
        {"band": bucket, "wide_band": floor(bucket / _BUCKETS_PER_WIDE_BUCKET)}
    )


def _aggregate_candidate_categories(
    prices: DataFrame, output_col: str, *keys: str
) -> DataFrame:
    """Group by `keys` and collect each category, its prior and sales count into `output_col`."""
    sales = prices.groupBy(*keys, "product_category", "prior").agg(
        F.sum("count").alias("sales")
    )
    candidate = struct("product_category", "prior", "sales")
    return sales.groupBy(*keys).agg(collect_list(candidate).alias(output_col))
