"""Lookup joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starmart.functions.predicates import all_of
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize

_SAMPLE_FRACTION = 0.01

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_equal: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df` on same-named columns, using an "inner", "left" or "anti" join.

    The result is equivalent to `df.join`. A lookup table within the broadcast threshold is
    broadcast. Otherwise both sides are shuffled, with hot keys salted and their lookup rows
    replicated for each salt. Null counts as a key, since an outer join shuffles those rows too.

    Pass `profile` to estimate hot keys from a DataFrame that has the same keys as `df` and is
    cheaper to scan. The estimate only affects partition balance, never the result.
    """
    if how not in ("inner", "left", "anti"):
        raise ValueError(f"unsupported join type {how}")
    on = list(on)
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), on, how, nulls_equal)
    hot_keys = find_hot_keys(df if profile is None else profile, on)
    if not hot_keys:
        return _join(df, lookup_df, on, how, nulls_equal)

    # Salt by input partition ID: this spreads even identical rows, and each row gets the same
    # salt when a task is retried.
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in on))
    num_salts = _salt_count(key_hash, hot_keys, shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _join(salted, replicated, [*on, "_salt"], how, nulls_equal).drop("_salt")


def prune_lookup_table(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large lookup table to the join keys in `df`, if those keys can be broadcast.

    For a small batch against a large table, this replaces the table's shuffle with a single scan.
    """
    if fits_broadcast(lookup_df):
        return lookup_df
    keys = materialize(df.select(*on).distinct(), "keys")
    if not fits_broadcast(keys):
        return lookup_df
    return materialize(lookup_df.join(broadcast(keys), list(on), "semi"), "matching")


def find_hot_keys(
    df: DataFrame, on: Sequence[str], num_partitions: int | None = None
) -> dict[int, float]:
    """Return a mapping from each hot key's `xxhash64` to its estimated share of rows.

    A key is hot if it would fill at least half a shuffle partition, so there are at most two per
    partition regardless of row count. Recent results are cached, since a table is often joined on
    the same key again. Use the estimates only for load balancing; results must not depend on them.

    `num_partitions` defaults to the session's shuffle partition count.
    """
    keys = df.select(*on)
    num_partitions = num_partitions or shuffle_partitions(df.sparkSession)
    return _estimate_hot_keys(_HotKeyQuery(keys.semanticHash(), num_partitions, keys))


@dataclass(frozen=True)
class _HotKeyQuery:
    plan_hash: int
    partitions: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=32)
def _estimate_hot_keys(keys: _HotKeyQuery) -> dict[int, float]:
    sampled = keys.rows.sample(_SAMPLE_FRACTION, seed=0)
    counts = sampled.groupBy(xxhash64(*sampled.columns).alias("key_hash")).count()
    share = col("count") / counts.agg(F.sum("count")).scalar()
    # Exploding a one-element array blocks filter pushdown, which would run the subquery again.
    shares = counts.select("*", explode(array(share)).alias("share"))
    hot_keys = shares.filter(
        (col("share") * 2 * keys.partitions >= 1) & (col("count") > 1)
    )
    return dict(hot_keys.drop("count").collect())


def _salt_count(
    key_hash: Column, hot_keys: Mapping[int, float], num_partitions: int
) -> Column:
    """Return a power-of-two salt count proportional to the key's share, to limit replication."""
    hashes_by_count = defaultdict(list)
    for hashed, share in hot_keys.items():
        hashes_by_count[
            2 ** ceil(log2(share * num_partitions * _SALTS_PER_PARTITION))
        ].append(hashed)
    cases = (
        when(key_hash.isin(hashes), count) for count, hashes in hashes_by_count.items()
    )
    return coalesce(*cases, lit(1))


def _join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str, nulls_equal: bool
) -> DataFrame:
    if not nulls_equal:
        return df.join(lookup_df, on, how)
    aliases = {key: f"_matched_{key}" for key in on}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
