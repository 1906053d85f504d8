"""Star schema repairs for duplicate facts, category spelling variants and orphaned foreign keys."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from starmart.operators.dimensions import build_placeholder_members
from starmart.operators.joins import lookup_join
from starmart.plans.star_build import verify_keys
from starmart.quality.staging_audits import normalise_name, build_canonical_category_map
from starmart.retail import CUSTOMER, FACT, MEASURES, PRODUCT, WIDE_STAR
from starmart.session import run_in_parallel
from starmart.sources.datasets import read_staging, create_working_copy
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import WriteTransaction
from starmart.specs import Dimension, Star

# Maps each customer key merged by the last repair to its surviving key.
MERGED_MEMBERS = "dim_customer_merges"


def build_member_merge_map(customers: DataFrame) -> DataFrame:
    """Map each duplicate member's customer_key to surviving_key, the lowest for its customer_id."""
    members = customers.select("customer_id", "customer_key").dropna()
    surviving_keys = members.groupBy("customer_id").agg(
        F.min("customer_key").alias("surviving_key")
    )
    joined = lookup_join(members, surviving_keys, ["customer_id"])
    return joined.filter("customer_key != surviving_key").drop("customer_id")


def remap_and_deduplicate_facts(fact: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Remap facts to the surviving customer keys and deduplicate, keeping the lowest sales_key.

    `copies` counts the input facts behind each output row. Facts without a transaction id are all
    kept, because a duplicate cannot be distinguished from a separate sale.
    """
    remapped = lookup_join(fact, merge_map, ["customer_key"], "left").withColumn(
        "customer_key", coalesce("surviving_key", "customer_key")
    )
    dedup_columns = [name for name in fact.columns if name != "sales_key"]
    null_id_discriminator = when(isnull("transaction_id"), col("sales_key"))
    groups = remapped.groupBy(*dedup_columns, null_id_discriminator)
    deduplicated = groups.agg(
        F.min("sales_key").alias("sales_key"), count("*").alias("copies")
    )
    return deduplicated.select(*fact.columns, "copies")


def merge_customer_members(txn: WriteTransaction) -> DataFrame:
    """Deduplicate the customer dimension and fact table; return the facts with their `copies`."""
    customers = txn.table(CUSTOMER.table)
    fact = txn.detach(FACT, txn.paths(FACT))
    merge_map = txn.replace(MERGED_MEMBERS, build_member_merge_map(customers))
    deduplicated, _ = run_in_parallel(
        txn.spark,
        lambda: txn.append_annotated(
            FACT, remap_and_deduplicate_facts(fact, merge_map)
        ),
        lambda: txn.replace(
            CUSTOMER.table, customers.join(merge_map, "customer_key", "anti")
        ),
    )
    return deduplicated


def merge_category_variants(txn: WriteTransaction, staging: DataFrame) -> DataFrame:
    """Merge product members that differ only in case and spacing, keeping the lowest key.

    The surviving member takes the most frequent staged spelling, if any. Only fact files that
    reference a removed member are rewritten. Returns all resulting facts with old_product_key.
    """
    normalised_category = normalise_name("product_category").alias("group")
    canonical_names = (
        build_canonical_category_map(staging)
        .select(normalised_category, "canonical_category")
        .distinct()
    )
    surviving_key = F.min("product_key").over(Window.partitionBy("group"))
    members = (
        txn.table(PRODUCT.table)
        .select("*", normalised_category)
        .join(canonical_names, "group", "left")
    )
    members = members.select(
        col("product_key").alias("old_product_key"),
        when(isnull("group"), col("product_key"))
        .otherwise(surviving_key)
        .alias("product_key"),
        coalesce("canonical_category", "product_category").alias("product_category"),
    )
    members = materialize(members, "members")
    is_survivor = expr("product_key = old_product_key")
    txn.replace(PRODUCT.table, members.filter(is_survivor).drop("old_product_key"))

    merge_map = members.filter(~is_survivor).selectExpr(
        "old_product_key AS product_key", "product_key AS to"
    )
    affected = lookup_join(txn.with_source_file(FACT), merge_map, ["product_key"])
    old_key = {"old_product_key": col("product_key")}
    remapped = lookup_join(
        txn.take_out(FACT, affected), merge_map, ["product_key"], "left"
    )
    remapped = remapped.withColumns(
        {**old_key, "product_key": coalesce("to", "product_key")}
    )
    unaffected = txn.table(FACT).withColumns(old_key)
    return unaffected.unionByName(txn.append_annotated(FACT, remapped.drop("to")))


def add_placeholder_members(txn: WriteTransaction, star: Star) -> DataFrame:
    """Append a placeholder member for every orphaned foreign key, and return the added keys.

    A placeholder has only its key, unless the key encodes a valid date. Inner joins then retain
    its facts, and its attributes can be backfilled without rewriting the fact table.
    """
    fact = txn.table(star.fact_table)

    def append_placeholders(dimension: Dimension) -> DataFrame:
        foreign_keys = fact.select(dimension.key).dropna().distinct()
        orphaned_keys = foreign_keys.join(
            txn.table(dimension.table), dimension.key, "anti"
        )
        inserted = txn.append(
            dimension.table, build_placeholder_members(orphaned_keys, dimension)
        )
        return inserted.select(
            lit(dimension.table).alias("table_name"),
            col(dimension.key).alias("member_key"),
        )

    placeholder_dfs = run_in_parallel(
        txn.spark,
        *(partial(append_placeholders, dimension) for dimension in star.dimensions),
    )
    verify_keys(txn, star)
    return reduce(DataFrame.union, placeholder_dfs)


def repair_foreign_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add placeholders for orphaned keys in a copy of the star schema; return the added keys."""
    with create_working_copy(spark, data_dir, WIDE_STAR.tables, target).change() as txn:
        return add_placeholder_members(txn, WIDE_STAR)


def repair_fanout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each customer's members in a copy of the star schema, and deduplicate the facts."""
    with create_working_copy(
        spark, data_dir, [CUSTOMER.table, FACT], target
    ).change() as txn:
        return merge_customer_members(txn)


def merge_category_spellings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge category spelling variants in a copy of the star schema; return the resulting facts."""
    with create_working_copy(
        spark, data_dir, [PRODUCT.table, FACT], target
    ).change() as txn:
        facts = merge_category_variants(txn, read_staging(spark, data_dir))
    keys = ["customer_key", "old_product_key", "product_key", "date_key"]
    return lookup_join(facts, txn.table(PRODUCT.table), ["product_key"], "left").select(
        "sales_key", "transaction_id", *keys, "product_category", *MEASURES
    )
