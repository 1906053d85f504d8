"""Test that operators match reference implementations and balance partitions under data skew."""

from fractions import Fraction
from itertools import accumulate
from math import ceil
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from starmart.errors import ConstraintViolation
from starmart.operators.components import connected_components
from starmart.operators.constraints import require_foreign_keys, require_primary_keys
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_identity, with_unique_key
from starmart.operators.running import order_statistics, running_totals
from starmart.operators.sampling import preview, stratified_sample
from starmart.sources.scratch import materialize
from tests.support import to_multiset, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(60_000, numPartitions=16).select(
        key.alias("key"), lit("x").alias("load")
    )


def largest_partition_share(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how, nulls_equal):
    int_key_expr = "int(nullif(greatest(id, 0), 9)) AS key"
    lookup_df = spark.range(-2, 500).selectExpr(int_key_expr, "id AS member")
    condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if nulls_equal
        else skewed.key == lookup_df.key
    )
    expected_df = skewed.join(lookup_df, condition, how).drop(lookup_df.key)
    assert to_multiset(
        lookup_join(skewed, lookup_df, ["key"], how, nulls_equal)
    ) == to_multiset(expected_df)


@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_spreads_identical_hot_key_rows_across_partitions(spark, skewed):
    lookup_df = spark.range(60_000).selectExpr("id AS key", "id AS member")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(lookup_join(skewed, lookup_df, ["key"], "left")) < 1 / 4
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_identity_keys_are_consecutive_for_identical_rows(spark, partitions):
    sparse_df = spark.range(3000, numPartitions=partitions).filter("id % 1500 >= 1000")
    df = sparse_df.select(lit("same").alias("text"))
    keyed_df = with_identity(df, "key", after=-5)
    assert sorted(collect_tuples(keyed_df)) == [(key, "same") for key in range(-4, 996)]


@pytest.mark.usefixtures("no_broadcast")
def test_identity_keys_follow_sort_order(spark):
    df = spark.range(500, numPartitions=3).selectExpr(
        "nullif(id * 7 % 500, 0) AS value"
    )
    keyed_df = with_identity(df, "key", order_by=["value"])
    assert sorted(collect_tuples(keyed_df)) == [
        *((key, key) for key in range(1, 500)),
        (500, None),
    ]


def test_with_identity_rejects_existing_key_column(spark):
    with pytest.raises(ValueError, match="always generated"):
        with_identity(spark.range(1), "id")


@pytest.mark.parametrize(
    ("stored", "least"), [((0, 0), 1), ((-9, -3), 1), ((0, 100), 100)]
)
def test_unique_keys_are_positive_and_exceed_existing_keys(spark, stored, least):
    existing_df = spark.range(*stored).toDF("key")
    keyed_df = with_unique_key(spark.range(50, numPartitions=4), "key", existing_df)
    keys = {key for key, _ in collect_tuples(keyed_df)}
    assert (len(keys), min(keys)) == (50, least)


def test_unique_key_overflow_raises(spark):
    near_max_keys_df = spark.range(2**63 - 3, 2**63 - 1).toDF("key")
    with pytest.raises(SparkRuntimeException, match="key is used up"):
        with_unique_key(spark.range(5), "key", near_max_keys_df).collect()


@pytest.mark.parametrize(
    ("extra", "problem"), [("-64", "repeated"), ("NULL", "missing")]
)
def test_primary_key_check_reports_violation_type(spark, extra, problem):
    valid_df = spark.range(-200, 200)
    require_primary_keys({"id": valid_df, "other": valid_df.toDF("other")})
    with pytest.raises(ConstraintViolation, match=problem):
        require_primary_keys({"id": valid_df.union(spark.sql(f"SELECT {extra}"))})


def test_foreign_key_check_allows_nulls_and_rejects_orphans(spark):
    child_df = spark.sql("SELECT * FROM VALUES (1L), (NULL), (5L) AS child(shop_key)")
    require_foreign_keys(child_df, {"shop_key": spark.range(6).toDF("shop_key")})
    with pytest.raises(ConstraintViolation, match="fk_shop: 5"):
        require_foreign_keys(child_df, {"shop_key": spark.range(5).toDF("shop_key")})


@pytest.mark.usefixtures("no_broadcast")
def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(900).selectExpr("id", "id < 100 AS small", "id % 13 - 4 AS amount")
    totals_df = running_totals(
        df, [desc("id")], {"sum": col("amount")}, within=["small"]
    )
    expected = {}
    for ids in (range(99, -1, -1), range(899, 99, -1)):
        expected |= zip(ids, accumulate(key % 13 - 4 for key in ids))
    assert dict(collect_tuples(totals_df.select("id", "sum"))) == expected


def test_order_statistics_are_exact(spark):
    df = spark.range(1001).selectExpr(
        "id % 2 AS side", "xxhash64(id) % (1 + id * id) AS value"
    )
    quantiles = {f"at_{step}": Fraction(step, 7) for step in range(1, 8)}
    actual = collect_tuples(order_statistics(df, "value", quantiles, ["side"]))
    assert len(actual) == 2
    for side, *statistics in actual:
        values = sorted(value for group, value in collect_tuples(df) if group == side)
        assert statistics == [
            values[ceil(q * len(values)) - 1] for q in quantiles.values()
        ]


def test_connected_components_on_long_path_cycle_and_star_graphs(spark):
    node_ids = Random(1).sample(range(10_000), 700)
    path = node_ids[:400]
    cycle = node_ids[400:500]
    star = node_ids[500:]
    edges = [*zip(path, path[1:]), *zip(cycle, cycle[1:] + cycle[:1])]
    edges += [(star[0], leaf) for leaf in star] * 2
    labels_df = connected_components(spark.createDataFrame(edges, "x bigint, y bigint"))
    components_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in collect_tuples(components_df)) == sorted(
        map(sorted, (path, cycle, star))
    )


def test_stratified_sample_is_exact_in_size_unbiased_and_independent_of_partitioning(
    spark,
):
    df = spark.range(40_101).selectExpr(
        "id", "CASE WHEN id < 101 THEN id > 0 END AS stratum"
    )
    repartitioned_df = materialize(
        df.repartition(5).sortWithinPartitions(desc("id")), "rows"
    )
    first_sample, second_sample = (
        collect_tuples(stratified_sample(input_df, "stratum", "id", Fraction(1, 100)))
        for input_df in (df, repartitioned_df)
    )
    assert to_multiset(first_sample) == to_multiset(second_sample)
    sizes = to_multiset([row[1:] for row in first_sample])
    assert sizes == {(False, 1, 1): 1, (True, 100, 1): 1, (None, 40_000, 400): 400}
    assert sum(row[0] > 20_100 for row in first_sample) == pytest.approx(200, abs=50)


def test_ordered_preview_returns_first_rows(spark):
    assert collect_tuples(preview(spark.range(9, 0, -1), 2, order_by=["id"])) == [
        (1,),
        (2,),
    ]
