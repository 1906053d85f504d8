"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np

import corpus_pipeline
from starmart.llm.__main__ import main
from starmart.llm.tables import SCHEMAS
from starmart.llm.tokens import ID_TYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, collect_tuples


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    footer = generate_text("footer", 300)
    benchmark_text = generate_text("item", 30)
    original = generate_text("original", 200)
    clean = {doc_id: generate_text(doc_id) for doc_id in range(60)}
    # The toxic texts are synthetic test data.
    toxic = {
        doc_id: f"{generate_text(doc_id)} you worthless idiot"
        for doc_id in range(100, 130)
    }
    with_footer = {
        doc_id: f"{generate_text(doc_id, 8)}\n{footer}" for doc_id in range(200, 206)
    }
    duplicates = {
        300: original,
        301: original,
        302: replace_random_words(original, 2, 0),
    }
    contaminated = {400: f"{generate_text(400)} {benchmark_text}"}
    docs = clean | toxic | with_footer | duplicates | contaminated
    data_dir = write_corpus(
        tmp_path,
        documents=list(docs.items()),
        labels=[
            (doc_id, None, int(doc_id in toxic)) for doc_id in [*clean, *toxic][:-5]
        ],
        benchmark=[(1, benchmark_text)],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir)
    token_counts = dict(collect_tuples(pieces_df.groupBy("doc_id").sum("length")))
    assert set(token_counts) == {*clean, *with_footer, 300}
    assert [doc_id for doc_id in with_footer if token_counts[doc_id] > 300] == [205]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, awkward_corpus
):
    rows = [
        (None, None),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, SCHEMAS["documents"]))

    def run_stage(named_stage):
        return named_stage[1](spark, docs_df, awkward_corpus).toArrow()

    with ThreadPoolExecutor() as pool:
        *filter_results, packed = pool.map(run_stage, corpus_pipeline.STAGES)
    uncontaminated_rows = [row for row in rows if row[1] != "one"]
    for result, expected_rows in zip(
        filter_results, [rows, rows, rows, uncontaminated_rows], strict=True
    ):
        assert result.schema.names == docs_df.columns
        assert to_multiset(result.select(["doc_id", "text"])) == to_multiset(
            expected_rows
        )
    packed_doc_ids = [row["doc_id"] for row in packed.to_pylist() if row["piece"] == 0]
    assert to_multiset(packed_doc_ids) == to_multiset([doc_id for doc_id, _ in rows])


def test_cli_runs_single_job(spark, awkward_corpus, tmp_path):
    main(["page_texts", awkward_corpus, str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == 4


def test_cli_writes_training_sequences_and_chats(spark, tmp_path):
    # The chat turns are synthetic test data.
    turns = [(7, 1, "assistant", "Yes"), (7, 0, "user", "Ready?")]
    docs = [(1, "Hello world"), (2, None)]
    data_dir = write_corpus(tmp_path / "data", documents=docs, conversations=turns)

    def run_and_read_single_row(job_name):
        main([job_name, data_dir, str(tmp_path / job_name)])
        (row,) = spark.read.parquet(str(tmp_path / job_name)).collect()
        return row

    sequence = run_and_read_single_row("training_sequences")
    chat = run_and_read_single_row("training_chats")
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [15496, 995, 2, 2]
    assert sequence.offsets == [0, 3]
    assert chat.formatted.startswith("<|im_start|>user\nReady?<|im_end|>\n")
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["Yes"]
