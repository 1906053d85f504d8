"""Tests that line deduplication keeps a shared line in one document, however many contain it."""

import re

import pytest

from starmart.llm import jobs
from starmart.llm.duckdb_sql import DEDUPLICATED_LINES
from starmart.llm.line_dedup import (
    apply_bitmaps,
    build_keep_bitmaps,
    remove_repeated_lines,
)
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, collect_tuples


def test_job_matches_sql(result_of, corpus):
    assert_matches_sql(result_of(jobs.deduplicated_lines), corpus, DEDUPLICATED_LINES)


def test_job_uses_no_python_udfs(spark, sample_dir, capsys):
    jobs.deduplicated_lines(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_length_counts_code_points_and_case_folding_is_ascii_only(spark):
    lines = ["é" * 40, "é" * 39, "four documents only".ljust(40, ".")]
    rows = [(doc_id, "\n".join(lines)) for doc_id in range(4)]
    rows += [(4, "\n".join(lines[:2])), (5, "É" * 40)]
    bitmaps_df = build_keep_bitmaps(make_df(spark, rows))
    assert sorted(collect_tuples(bitmaps_df.select("doc_id", "keep"))) == [
        (doc_id, [{"first": 1, "length": 2}]) for doc_id in range(4)
    ]


def test_preserves_null_ids_duplicate_rows_and_extra_columns(spark):
    cases = [
        (None, "shared\nx", "x"),
        (1, "SHARED", ""),
        (1, "SHARED", ""),
        (1, "y\n shared\r\n\nshared", "y\n"),
        (2, "shared\nshared", "shared\nshared"),
        (3, None, None),
        (3, "once", "once"),
        (3, "once", "once"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, [row[:2] for row in cases]))
    deduplicated_df = remove_repeated_lines(docs_df, min_length=4, min_docs=2)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [row[::2] for row in cases]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_lines_are_deduplicated_globally(spark):
    docs_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        r"'everywhere\n' || id || if(id = 7, repeat('\nonly here\neverywhere', 30000), '') AS text",
    )
    result_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, min_length=9))
    counts_df = result_df.selectExpr("doc_id = 19999", "n_lines", "n_dropped")
    assert to_multiset(counts_df) == {
        (False, 2, 1): 19_998,
        (False, 60_002, 30_001): 1,
        (True, 2, 0): 1,
    }
