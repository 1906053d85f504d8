"""Test exact document metrics and host filtering that accounts for sample size."""

import pytest

from starmart.llm import jobs
from starmart.llm.duckdb_sql import RULE_MEASURES_CONTENT
from starmart.llm.quality_rules import METRICS, apply_host_rules, measure_documents
from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, collect_tuples

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_job_matches_reference_sql(result_of, corpus, sample_dir):
    result = result_of(jobs.host_rule_verdicts)
    verdict_columns = ["kept", "rule_failed", "host_failure_rate"]
    assert_matches_sql(result, corpus, RULE_MEASURES_CONTENT, verdict_columns)
    outcomes = set(collect_tuples(result.select(["base_failed", "kept"])))
    assert (True, True) not in outcomes
    if corpus == sample_dir:
        assert outcomes == {(True, False), (False, True)}


def test_document_metrics_match_expected_values(spark):
    text = "a b c d e f g h\n\n \né# <\na b c d e f g h\n\n \nA b c d e f g h"
    metrics_df = measure_documents(
        make_df(spark, [(1, text, None)], SOURCE_DOCS_SCHEMA)
    )
    assert collect_tuples(metrics_df.select(*METRICS, "base_failed")) == [
        (26, 27, 2, 1, 16, True)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_same_failure_rate_blocks_large_host_but_not_small_host(spark):
    host_counts = {"large": (300, 100), "small": (3, 1), None: (30, 1)}
    host_counts |= {f"usual{i}": (1 + i % 3, 18) for i in range(30)}
    rows = [
        (None, text, host)
        for host, (fail_count, pass_count) in host_counts.items()
        for text in ["too short"] * fail_count + [generate_text(0)] * pass_count
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, SOURCE_DOCS_SCHEMA))
    results = apply_host_rules(docs_df).toArrow().to_pylist()
    assert len(results) == len(rows)
    retained_counts = to_multiset([row["host"] for row in results if row["kept"]])
    assert retained_counts == {
        host: pass_count
        for host, (_, pass_count) in host_counts.items()
        if host != "large"
    }
    rates = {row["host"]: row["host_failure_rate"] for row in results}
    assert rates["usual0"] < rates["small"] < 0.5 < 0.7 < rates["large"] < 0.75
    assert rates[None] is None
