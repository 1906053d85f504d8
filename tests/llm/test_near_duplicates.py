"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.bottom_k import SimilarityConfig
from starmart.llm.duckdb_sql import NEAR_DUPLICATE_GROUPS
from starmart.llm.linking import EDGE_SCHEMA, find_component_roots, find_spanning_edges
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starmart.llm.texts import list_array
from starmart.operators.components import connected_components
from starmart.session import session_settings
from tests.llm.support import (
    replace_random_words,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset, collect_tuples


def components_by_brute_force(texts, shingle_size):
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(shingle_size))))
        for text in texts
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(labels[:], 2):
        if 5 * len(shingle_sets[left] & shingle_sets[right]) >= 4 * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_job_matches_sql(result_of, corpus):
    assert_matches_sql(result_of(jobs.near_duplicates), corpus, NEAR_DUPLICATE_GROUPS)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("width", "list_size", "block_shingles"), [(2, 5, 4000), (5, 1000, 9000)]
)
def test_large_cluster_matches_brute_force_across_list_and_block_sizes(
    spark, width, list_size, block_shingles
):
    base_text = generate_text("base", 150)
    texts = [base_text] * 40 + [
        replace_random_words(base_text, 1 + seed % 12, seed) for seed in range(100)
    ]
    for seed in range(100, 140):
        texts.append(replace_random_words(texts[-1], 2, seed))
    texts += [generate_text(seed) for seed in range(30)]
    Random(0).shuffle(texts)
    docs_df = make_df(spark, list(enumerate(texts)))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        groups_df = near_duplicate_groups(
            docs_df, SimilarityConfig(width), list_size, block_shingles
        )
    actual = [
        component
        for _, component in sorted(
            collect_tuples(groups_df.select("doc_id", "component_id"))
        )
    ]
    assert actual == components_by_brute_force(texts, width)


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    text = generate_text(1)
    long_text = generate_text(2, 30_000)
    expected_rows = [
        (None, text),
        (None, text),
        (1, text),
        (1, text),
        (1, long_text),
        (4, ""),
        (5, None),
    ]
    expected_rows += [(6, "too short"), (8, "short too")]
    duplicate_rows = [
        (2, replace_random_words(long_text, 50, 0)),
        (3, text.upper()),
        (3, text),
        (7, "Too\nshort"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, expected_rows + duplicate_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected_rows
    )


@pytest.mark.parametrize("shared", [4, 40, 52, 400, 4000])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(shared):
    config = SimilarityConfig()
    random = np.random.default_rng(shared)

    def compute_pass_rate(num_unshared):
        hashes = random.integers(2**63, size=(300, shared + num_unshared))
        sides = (
            hashes[:, : shared + num_unshared // 2],
            hashes[:, num_unshared // 2 :],
        )
        sketches = (config.sketch_matrix(list_array(np.sort(side))) for side in sides)
        return config.may_link(*sketches).mean()

    assert compute_pass_rate(num_unshared=shared // 4) == 1
    assert compute_pass_rate(num_unshared=shared * 4) < 0.01


def test_rejects_sketch_too_small_for_threshold():
    assert SimilarityConfig().least_shared == 30
    with pytest.raises(ValueError, match="larger sketch"):
        assert SimilarityConfig(threshold=Fraction(1, 10)).least_shared


def test_spanning_edges_contain_one_edge_per_duplicate(spark):
    nodes_df = spark.range(3000).selectExpr("id % 2 AS group", "id AS node")
    edges_df = find_spanning_edges(
        nodes_df, lambda _: lambda left, _: np.ones(len(left), bool), nodes_df.node
    )
    assert sorted(collect_tuples(edges_df)) == [
        (node, node % 2) for node in range(2, 3000)
    ]


@pytest.mark.parametrize("task_links", [0, 1000])
def test_components_are_independent_of_edges_per_task(spark, task_links):
    chain = Random(1).sample(range(100, 1000), 60)
    edges_df = make_df(spark, [*pairwise(chain), (7, 5), (5, 7), (3, 3)], EDGE_SCHEMA)
    expected = {**dict.fromkeys(chain, min(chain)), 5: 5, 7: 5}
    assert dict(collect_tuples(find_component_roots(edges_df, task_links))) == expected


def test_small_graph_components_are_merged_across_tasks(spark, monkeypatch):
    cross_task_edges = []

    def connected_components_spy(contracted_edges_df):
        cross_task_edges.extend(
            edge for edge in collect_tuples(contracted_edges_df) if edge[0] != edge[1]
        )
        return connected_components(contracted_edges_df)

    monkeypatch.setattr(
        "starmart.llm.linking.connected_components", connected_components_spy
    )
    nodes = Random(2).sample(range(-500, 500), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges_df = make_df(
        spark, [edge for chain in chains for edge in pairwise(chain)], EDGE_SCHEMA
    )
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert to_multiset(find_component_roots(edges_df.repartition(4))) == to_multiset(
        expected
    )
    assert cross_task_edges
