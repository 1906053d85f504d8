"""Test the physical plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest
from pyspark.sql.functions import col

from starmart.operators.facts import resolve_facts
from starmart.operators.keys import with_identity
from starmart.operators.sketches import BloomFilter
from starmart.plans.merge import compare_versions
from starmart.quality import jobs as quality
from starmart.quality.duplicates import compare_transactions
from starmart.reports import jobs as reports
from starmart.retail import MEASURES, WIDE_LAYOUT, WIDE_STAR
from starmart.session import session_settings
from starmart.sources.datasets import read_staging, read_star, read_table
from starmart.sources.positional_csv import check_lines, rejected_lines
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import SOURCE_FILE
from tests.support import to_multiset

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_null_key_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(quality.null_key_facts(spark, sample_dir))
    assert "PushedFilters: [Or(Or(IsNull(date_key)" in plan
    assert "price_per_unit" not in plan


def test_resolve_facts_avoids_shuffle_with_small_dimensions(spark, sample_dir, plan_of):
    dimensions = read_star(spark, sample_dir).dimensions
    plan = plan_of(
        resolve_facts(read_staging(spark, sample_dir), WIDE_STAR, dimensions)
    )
    assert not re.search("hashpartitioning|Python|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("no_broadcast")
def test_resolve_facts_uses_salted_join_above_broadcast_threshold(
    spark, sample_dir, plan_of
):
    dimensions = read_star(spark, sample_dir).dimensions
    plan = plan_of(
        resolve_facts(read_staging(spark, sample_dir), WIDE_STAR, dimensions)
    )
    assert "Broadcast" not in plan
    assert "_salt" in plan


def test_with_identity_avoids_shuffle_and_parses_offsets_once(spark, plan_of):
    plan = plan_of(with_identity(spark.range(100, numPartitions=4), "key"))
    assert not re.search("Exchange|Window|from_json", plan)


def test_top_customers_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(reports.top_customers_by_category(spark, sample_dir), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_csv_lines_are_split_once_and_codegen_fits_jit_limit(
    spark, sample_dir, plan_of
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lines_df = read_table(spark, sample_dir, "feed_lines")
        rejected_df = rejected_lines(check_lines(lines_df, WIDE_LAYOUT))
        assert plan_of(rejected_df).count("regexp_extract_all") == 1
        (method_size,) = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(rejected_df, "codegen")
        )
    assert int(method_size) < _MAX_COMPILED_METHOD_BYTES


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.mark.usefixtures("no_broadcast")
def test_compare_versions_uses_single_shuffle(spark, sample_dir, plan_of):
    fact_df = read_star(spark, sample_dir).fact.withColumn(
        SOURCE_FILE, col("_metadata.file_path")
    )
    diff_df = compare_versions(
        fact_df, read_staging(spark, sample_dir), "transaction_id", MEASURES
    )
    assert get_shuffle_keys(plan_of(diff_df, "simple")) == ["transaction_id"]


@pytest.mark.usefixtures("no_broadcast")
def test_bloom_filter_build_and_probe_shuffle_each_input_once(spark, plan_of):
    ids_df = spark.range(50_000)
    bloom_filter = BloomFilter.of(ids_df, "id")
    assert get_shuffle_keys(plan_of(bloom_filter.blocks, "simple")) == ["block_no"]
    stored_filter = BloomFilter(
        materialize(bloom_filter.blocks, "blocks"), bloom_filter.block_count
    )
    assert get_shuffle_keys(plan_of(stored_filter.screen(ids_df, "id"), "simple")) == [
        "block_no",
        "block_no",
    ]
    assert stored_filter.blocks.count() == 49


def create_transactions_df(ids_df, transaction_id_expr="string(id)"):
    measures = (f"nullif(id, 0) AS {name}" for name in MEASURES)
    return ids_df.selectExpr(f"{transaction_id_expr} AS transaction_id", *measures)


@pytest.mark.parametrize("size", [3_000_000, 12_000_000])
def test_compare_transactions_scales_partition_count_with_input_size(
    spark, plan_of, size
):
    transactions_df = create_transactions_df(spark.range(size))
    plan = plan_of(compare_transactions(transactions_df, transactions_df), "simple")
    partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    assert 2 * size / min(map(int, partition_counts)) <= 500_000
    assert get_shuffle_keys(plan) == ["transaction_id"]
    assert "Aggregate" not in plan.partition("Exchange")[2]


def test_hot_transaction_ids_are_preaggregated_and_compared_correctly(spark, plan_of):
    id_expr = "CASE WHEN id < 9000 THEN 'kept' WHEN id < 18000 THEN 'amended' ELSE string(id) END"
    staging_df = create_transactions_df(spark.range(18_002), id_expr)
    fact_df = create_transactions_df(
        spark.range(18_003).filter("id NOT IN (9000, 18001)"), id_expr
    )
    diff_df = compare_transactions(
        staging_df.union(staging_df), fact_df, rows_per_task=5000
    )
    assert re.search(r"Exchange .*\n.*partial_count", plan_of(diff_df, "simple"))
    assert to_multiset(diff_df) == to_multiset(
        [
            ("kept", "same", 18_000, 9000),
            ("amended", "changed", 18_000, 8999),
            ("18000", "same", 2, 1),
            ("18001", "staged_only", 2, 0),
            ("18002", "stored_only", 0, 1),
        ]
    )
