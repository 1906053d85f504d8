"""Category recommendations using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    datediff,
    expr,
    floor,
    get,
    isnan,
    isnotnull,
    lit,
    posexplode,
    row_number,
)

from starmart.functions.arrays import unrolled_array, constant_array
from starmart.operators.joins import lookup_join
from starmart.reports.sales import sales
from starmart.retail import CUSTOMER, DATE, PRODUCT
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize

_PURCHASE_KEY = ["customer_id", "product_category"]
_SCORE_SCALE = 10**9


def backtest_recommendations(
    star: SalesStar, top_k: int = 3, holdout_days: int = 90
) -> DataFrame:
    """Train on sales before the holdout period and flag the recommendations bought during it."""
    purchases = sales(star, DATE, PRODUCT, CUSTOMER)
    max_date = purchases.agg(F.max("full_date")).first()[0]
    is_holdout = datediff(lit(max_date).cast("date"), "full_date") < holdout_days
    counts = purchases.groupBy(_PURCHASE_KEY).agg(
        count_if(~is_holdout).alias("purchases")
    )
    counts = materialize(counts, "purchases")
    recommendations = recommend(counts.filter("purchases > 0"), top_k)
    joined = recommendations.join(counts.filter("purchases = 0"), _PURCHASE_KEY, "left")
    return joined.select(
        *recommendations.columns, isnotnull("purchases").alias("bought_later")
    )


def recommend(counts: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's `top_k` unpurchased categories, ranked from 1.

    `counts` holds purchase counts per customer_id and product_category. A candidate's score sums
    the affinities from the customer's purchased categories, weighted by purchase share; ties go to
    the category with more buyers. The model is one affinity array per category, so the product
    dimension bounds both its size and the work per customer. No pairwise customer comparison is
    needed.
    """
    buyer_counts = counts.groupBy("product_category").count().collect()
    categories = [
        name
        for name, _ in sorted(buyer_counts, key=lambda row: (-row["count"], row[0]))
    ]
    catalog = constant_array(categories, "string")
    num_categories = max(len(categories), 1)

    customer_total = F.sum("purchases").over(Window.partitionBy("customer_id"))
    position = array_position(catalog, col("product_category")).cast("int") - 1
    shares = counts.withColumns(
        {"share": counts.purchases / customer_total, "position": position}
    )
    affinities = materialize(_compute_affinities(shares, num_categories), "affinities")
    # Quantise scores so floating-point summation order does not affect the ranking.
    score_desc = floor(col("score") * _SCORE_SCALE).desc()
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(score_desc, "position")
    )
    return (
        lookup_join(shares, affinities, ["product_category"], profile=counts)
        .groupBy("customer_id")
        .agg(
            unrolled_array("sum(share * affinities[{}])", num_categories).alias(
                "scores"
            )
        )
        .select("customer_id", posexplode("scores").alias("position", "score"))
        .filter(~isnan("score"))
        .withColumn("place", rank)
        .filter(col("place") <= top_k)
        .select(
            "customer_id", "place", get(catalog, "position").alias("product_category")
        )
    )


def _compute_affinities(shares: DataFrame, num_categories: int) -> DataFrame:
    """Compute, for each category, the distribution of its buyers' purchases over other categories.

    Buyers are weighted by the category's share of their purchases, so an account that buys
    everything, such as the walk-in customer account, has little influence. Self-affinity is NaN,
    which propagates to the score and excludes categories a customer has already bought.
    """
    preferences = unrolled_array(
        "log1p(sum(if(position = {}, purchases, 0)))", num_categories
    )
    other_total = expr(
        "aggregate(strengths, 0D, (a, b) -> a + b) - strengths[position]"
    )
    affinity_sql = (
        "if(index = position, double('NaN'), zeroifnull(try_divide(strength, others)))"
    )
    affinities = expr(f"transform(strengths, (strength, index) -> {affinity_sql})")
    return (
        shares.groupBy("customer_id")
        .agg(preferences.alias("tastes"))
        .join(
            shares.hint("merge"), "customer_id"
        )  # Already co-partitioned by customer_id.
        .groupBy("product_category", "position")
        .agg(
            unrolled_array("sum(share * tastes[{}])", num_categories).alias("strengths")
        )
        .withColumn("others", other_total)
        .select("product_category", affinities.alias("affinities"))
    )
