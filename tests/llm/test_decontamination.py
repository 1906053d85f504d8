"""Tests for exact word-level matching of benchmark passages and their spans in the original text."""

import pytest

from starmart.llm import jobs
from starmart.llm.decontamination import Decontaminator
from starmart.llm.duckdb_sql import BENCHMARK_CONTAMINATION
from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def test_job_matches_sql(result_of, corpus):
    assert_matches_sql(
        result_of(jobs.benchmark_contamination), corpus, BENCHMARK_CONTAMINATION
    )


def test_span_offsets_refer_to_original_text(spark):
    benchmark_df = make_df(
        spark,
        [(7, "Wie heißt DU?", "Ich bin 42")],
        "item_id int, question string, answer string",
    )
    text = "🙂 so: wie -- heißt\n\ndu... nicht bin 42; ICH bin 42! ich bin 420"
    row = (
        Decontaminator(benchmark_df, ["question", "answer"])
        .report(make_df(spark, [(1, text)]))
        .first()
    )
    passages = [text[span.start : span.end] for span in row.spans]
    assert passages == ["wie -- heißt\n\ndu", "ICH bin 42"]
    assert (row.n_words, row.n_hit, row.item_ids) == (14, 6, ["7"])


@pytest.mark.parametrize(("other_words", "contaminated"), [(247, True), (248, False)])
def test_contamination_threshold_is_five_percent_of_words(
    spark, other_words, contaminated
):
    benchmark_text = generate_text("item", 13)
    docs_df = make_df(spark, [(1, f"{generate_text(1, other_words)} {benchmark_text}")])
    assert Decontaminator(make_df(spark, [(1, benchmark_text)], ITEMS_SCHEMA)).report(
        docs_df
    ).first().contaminated == (contaminated)


def test_finds_passage_at_end_of_long_document(spark):
    benchmark_text = generate_text("item", 15)
    docs_df = make_df(spark, [(1, "filler " * 400_000 + benchmark_text)])
    row = (
        Decontaminator(make_df(spark, [(None, benchmark_text)], ITEMS_SCHEMA))
        .report(docs_df)
        .first()
    )
    assert (row.n_words, row.n_hit, row.item_ids) == (400_015, 15, [])
    assert row.spans[0].start == 2_800_000


def test_report_is_independent_of_benchmark_block_size(spark):
    texts = [generate_text(seed, 16) for seed in range(3)]
    benchmark_df = make_df(spark, list(enumerate(texts)), ITEMS_SCHEMA)
    rows = [
        (1, " x ".join(texts)),
        (1, texts[0]),
        (None, texts[1]),
        (2, None),
        (3, "clean"),
    ] * 2
    decontaminators = (
        Decontaminator(benchmark_df, pattern_bytes=size) for size in (10_000, 400)
    )
    single_block_report, multi_block_report = (
        sorted(map(str, collect_tuples(decontaminator.report(make_df(spark, rows)))))
        for decontaminator in decontaminators
    )
    assert multi_block_report == single_block_report


def test_clean_preserves_duplicate_rows_and_all_columns(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None), (2, "")]
    docs_df = with_conflicting_columns(
        make_df(spark, [*clean_rows, (1, "the secret answer")])
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    )
    cleaned_df = Decontaminator(benchmark_df).clean(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset([row[:2] for row in collect_tuples(cleaned_df)]) == to_multiset(
        clean_rows
    )
