"""Market basket analysis of product categories.

A basket is a set of categories, so its size is bounded by the product dimension for any customer.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from starmart.functions.arrays import unrolled_array, constant_array
from starmart.reports.sales import sales
from starmart.retail import CUSTOMER, DATE, PRODUCT
from starmart.sources.datasets import SalesStar
from starmart.sources.scratch import materialize, temporary_tables

# Number of 64-bit words per bitmask. Each bit represents one customer in a block.
_MASK_WORDS = 32


def find_same_day_pairs(star: SalesStar) -> DataFrame:
    """Return basket counts and lift for category pairs bought by a customer on the same day.

    Identical baskets are pre-aggregated. Each distinct basket is then multi-hot encoded and added
    to the co-occurrence counts of each of its categories, which avoids exploding it into pairs.
    """
    names = {
        name for (name,) in star.products.select("product_category").dropna().collect()
    }
    vocabulary = constant_array(sorted(names), "string")
    multi_hot = transform(
        vocabulary, lambda x: array_contains("categories", x).cast("int")
    )
    category_counts = (
        _build_baskets(sales(star, DATE, PRODUCT, CUSTOMER), "customer_id", "full_date")
        .groupBy("categories")
        .count()
        .withColumn("marks", multi_hot)
        .select("marks", "count", posexplode("categories").alias("place", "category_a"))
        .groupBy("category_a")
        .agg(
            unrolled_array("sum(count * marks[{}])", len(names)).alias("shared"),
            F.sum("count").alias("baskets_a"),
            F.sum(when(col("place") == 0, col("count"))).alias("baskets_led"),
        )
    )
    category_counts = materialize(category_counts, "categories")
    pairs = explode(
        map_from_arrays(vocabulary, category_counts.shared.cast("array<bigint>"))
    )
    counts_b = category_counts.select("category_a", "baskets_a").toDF(
        "category_b", "baskets_b"
    )
    total_baskets = category_counts.agg(F.sum("baskets_led").cast("double")).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return (
        category_counts.select(
            "category_a", "baskets_a", pairs.alias("category_b", "baskets_both")
        )
        .filter("category_a < category_b AND baskets_both > 0")
        .join(counts_b, "category_b")
        .select("category_a", "category_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn("lift", col("baskets_both") * total_baskets / lift_denominator)
    )


def find_frequent_itemsets(
    star: SalesStar, min_support: Fraction = Fraction(1, 50), min_customers: int = 5
) -> DataFrame:
    """Return category itemsets whose buyers meet both `min_support` and `min_customers`.

    As in Apriori, only frequent itemsets are extended, one category at a time. Support is counted
    per block of customers: each category has a bitmask of its buyers, and an itemset's buyers are
    the bitwise AND of its categories' masks. Only the counts are shuffled.
    """
    with temporary_tables(star.fact.sparkSession) as persist_result:
        baskets = _build_baskets(sales(star, PRODUCT, CUSTOMER), "customer_id")
        baskets_with_id = baskets.withColumn("number", monotonically_increasing_id())
        baskets = materialize(baskets_with_id, "baskets")
        customer_count = baskets.count()
        min_count = max(ceil(min_support * customer_count), min_customers)
        buyer_count = expr(
            " + ".join(f"bit_count(buyers[{i}])" for i in range(_MASK_WORDS))
        )

        itemsets = materialize(_build_category_bitmasks(baskets), "masks").select(
            array().cast("array<string>").alias("categories"),
            unrolled_array("-1L", _MASK_WORDS).alias("buyers"),
            "masks",
        )
        levels: list[DataFrame] = []
        while not levels or not levels[-1].isEmpty():
            candidates = _extend_itemsets(itemsets)
            counts = candidates.groupBy("categories").agg(
                F.sum(buyer_count).alias("customers")
            )
            levels.append(
                materialize(counts.filter(col("customers") >= min_count), "sets")
            )
            itemsets = candidates.join(levels[-1], "categories", "semi")
        frequent_itemsets = persist_result(reduce(DataFrame.union, levels), "sets")
    return frequent_itemsets.select(
        "categories",
        size("categories").alias("set_size"),
        "customers",
        (col("customers") / max(customer_count, 1)).alias("support"),
    )


def _build_category_bitmasks(baskets: DataFrame) -> DataFrame:
    """Group baskets into blocks by ID and collect each block's (category, bits) pairs as `masks`."""
    word_index = f"number div 64 % {_MASK_WORDS}"
    bit = "shiftleft(1L, int(number % 64))"
    bitmask = unrolled_array(f"bit_or(if({word_index} = {{}}, {bit}, 0))", _MASK_WORDS)
    block_id = expr(f"number div {64 * _MASK_WORDS}")
    return (
        baskets.select(
            block_id.alias("block"), "number", explode("categories").alias("category")
        )
        .groupBy("block", "category")
        .agg(bitmask.alias("bits"))
        .groupBy("block")
        .agg(collect_list(struct("category", "bits")).alias("masks"))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each category in its block that sorts after its last item."""
    last_category = try_element_at("categories", lit(-1))
    return (
        itemsets.select("*", inline("masks"))
        .filter(last_category.isNull() | (col("category") > last_category))
        .select(
            concat("categories", array("category")).alias("categories"),
            unrolled_array("buyers[{0}] & bits[{0}]", _MASK_WORDS).alias("buyers"),
            "masks",
        )
    )


def _build_baskets(purchases: DataFrame, *group_cols: str) -> DataFrame:
    categories = sort_array(collect_set("product_category")).alias("categories")
    return purchases.groupBy(*group_cols).agg(categories).select("categories")
