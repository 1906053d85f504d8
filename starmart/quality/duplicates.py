"""Detect duplicate files, transactions and customers."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    sha2,
    substring,
    when,
    xxhash64,
)

from starmart.operators.components import connected_components
from starmart.operators.joins import find_hot_keys, lookup_join
from starmart.operators.running import running_totals
from starmart.retail import MEASURES, TRANSACTION_COLUMNS
from starmart.sources.scratch import materialize

# SHA-256 digests are summed as four numeric parts of 15 hexadecimal digits each.
_DIGEST_PARTS = 4
_DIGITS_PER_PART = 15


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Map each file to the first file, by name, with the same lines in the same order.

    File contents are never collected. A cheap, order-insensitive sum of line hashes rules out most
    files without shuffling their lines. Only the remaining candidates have their lines ranked to
    compute an order-sensitive fingerprint.
    """
    checksum_cols = ["line_count", "line_hashes"]
    files_df = lines_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        F.sum(xxhash64("line_text").cast("decimal(20,0)")).alias("line_hashes"),
    )
    files_df = materialize(files_df, "files")
    duplicate_checksums_df = files_df.groupBy(checksum_cols).count().filter("count > 1")
    candidates_df = materialize(
        files_df.join(duplicate_checksums_df, checksum_cols, "semi").select(
            "file_name"
        ),
        "suspects",
    )
    fingerprints_df = _fingerprint_files(
        lookup_join(lines_df, candidates_df, ["file_name"])
    )
    originals_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("file_name").alias("original_file")
    )
    original_file = coalesce("original_file", "file_name")
    return files_df.join(
        fingerprints_df.join(originals_df, "fingerprint"), "file_name", "left"
    ).select(
        "file_name",
        "line_count",
        original_file.alias("original_file"),
        (original_file != col("file_name")).alias("is_copy"),
    )


def find_duplicate_transactions(staging_df: DataFrame) -> DataFrame:
    """Return row, version and customer counts and the first and last arrival per duplicated id."""
    versions_df = (
        _filter_duplicate_id_rows(staging_df)
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(
            count("*").alias("rows"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return versions_df.groupBy("transaction_id").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("versions"),
        count_distinct("customer_id").alias("customer_ids"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )


def compare_transactions(
    staging_df: DataFrame, fact_df: DataFrame, rows_per_task: int = 500_000
) -> DataFrame:
    """Classify each transaction id as 'staged_only', 'stored_only', 'same' or 'changed'.

    An id is 'same' if both tables hold the same set of measures for it. The tables are unioned and
    grouped rather than joined, so an id with many rows on both sides does not fan out.

    Map-side aggregation of rare ids would just hold a whole input split in memory, so they are
    first repartitioned into tasks of about `rows_per_task` rows. Hot keys that would overload such
    a task are pre-aggregated map-side instead, and their versions are spread across tasks.
    """
    compare_cols = ["transaction_id", *MEASURES]
    combined_df = staging_df.select(*compare_cols, lit(True).alias("is_staged")).union(
        fact_df.select(*compare_cols, lit(False))
    )
    parallelism = combined_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(combined_df.count() / rows_per_task), parallelism)
    keyed_df = combined_df.dropna(subset="transaction_id")
    is_hot_key = xxhash64("transaction_id").isin(
        list(find_hot_keys(keyed_df, ["transaction_id"], num_partitions))
    )
    repartitioned_df = keyed_df.filter(~is_hot_key).repartition(
        num_partitions, "transaction_id"
    )
    return _compare_staged_and_stored(repartitioned_df).union(
        _compare_staged_and_stored(keyed_df.filter(is_hot_key))
    )


def group_linked_customers(staging_df: DataFrame) -> DataFrame:
    """Group customers into connected components linked by shared transaction ids.

    Returns each customer id with its component's minimum id and size. A transaction's customers are
    linked to its minimum customer id rather than pairwise, so there are never more edges than rows.
    """
    pairs_df = _filter_duplicate_id_rows(
        staging_df.select("transaction_id", "customer_id").dropna()
    )
    pairs_df = materialize(pairs_df.distinct(), "claims")
    hubs_df = pairs_df.groupBy("transaction_id").agg(F.min("customer_id").alias("hub"))
    edges_df = lookup_join(pairs_df, hubs_df, ["transaction_id"])
    labels_df = connected_components(edges_df.select("customer_id", "hub"))
    components_df = labels_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_df = lookup_join(labels_df, components_df, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    customers_df = staging_df.select("customer_id").dropna().distinct()
    return customers_df.join(linked_df, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _compare_staged_and_stored(combined_df: DataFrame) -> DataFrame:
    versions_df = combined_df.groupBy("transaction_id", *MEASURES).agg(
        count_if(combined_df.is_staged).alias("staged"),
        count_if(~combined_df.is_staged).alias("stored"),
    )
    status = (
        when(F.sum("stored") == 0, "staged_only")
        .when(F.sum("staged") == 0, "stored_only")
        .when(F.min(least("staged", "stored")) > 0, "same")
        .otherwise("changed")
    )
    return versions_df.groupBy("transaction_id").agg(
        status.alias("status"),
        F.sum("staged").alias("staged_rows"),
        F.sum("stored").alias("stored_rows"),
    )


def _filter_duplicate_id_rows(df: DataFrame) -> DataFrame:
    counts_df = df.dropna(subset="transaction_id").groupBy("transaction_id").count()
    duplicate_ids_df = materialize(
        counts_df.filter("count > 1").drop("count"), "repeated"
    )
    return lookup_join(df, duplicate_ids_df, ["transaction_id"])


def _fingerprint_files(lines_df: DataFrame) -> DataFrame:
    """Compute an order-sensitive fingerprint per file by summing digests of (rank, line text).

    Ranks are used because line numbers may have gaps.
    """
    ranked_df = running_totals(
        lines_df, ["line_no"], {"rank": lit(1)}, within=["file_name"]
    )
    digests_df = ranked_df.withColumn(
        "digest", sha2(concat_ws(":", "rank", "line_text"), 256)
    )
    digest_parts = [
        conv(
            substring("digest", 1 + index * _DIGITS_PER_PART, _DIGITS_PER_PART), 16, 10
        )
        for index in range(_DIGEST_PARTS)
    ]
    part_sums = array(*(F.sum(part.cast("decimal(20,0)")) for part in digest_parts))
    return digests_df.groupBy("file_name").agg(part_sums.alias("fingerprint"))
