"""Test the quality classifier against unseen labels. Low-quality texts are synthetic."""

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.quality_classifier import sample_distinct_texts, fit_quality
from starmart.llm.weak_labels import LABELLERS, LabelModel, votes
from tests.llm.support import (
    make_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples


def generate_uppercase_text(seed):
    return "!! ".join(generate_text(seed).upper().split())


def test_job_scores_all_documents_and_matches_ground_truth(
    result_of, corpus, sample_dir
):
    rows = {row["doc_id"]: row for row in result_of(jobs.quality_scores).to_pylist()}
    docs = read_rows(corpus, "documents")
    assert sorted(rows) == [doc["doc_id"] for doc in docs]
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert all(rows[doc["doc_id"]]["score"] == 0 for doc in docs if not doc["text"])
    if corpus == sample_dir:
        labels = read_rows(corpus, "labels")
        assert (
            np.mean([rows[row["doc_id"]]["kept"] == row["quality"] for row in labels])
            > 0.98
        )


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    vote_matrix = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    )
    vote_matrix *= rng.random(vote_matrix.shape) < 0.7
    model = LabelModel.fit(*np.unique(vote_matrix, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.posterior(np.array([[-1, 0, 1, 1, 1]]))[0] < 0.5


def test_labellers_abstain_on_blank_text():
    good, bad, empty = votes(
        [generate_text(0).encode(), generate_uppercase_text(0).encode(), b" "],
        LABELLERS,
    )
    assert (good.min(), good.max(), bad.min(), bad.max(), empty.any()) == (
        0,
        1,
        -1,
        0,
        False,
    )


def test_model_trained_on_bounded_sample_filters_unseen_documents(spark):
    texts = [
        generate_uppercase_text(doc_id) if doc_id % 5 == 0 else generate_text(doc_id)
        for doc_id in range(600)
    ]
    train_df = with_conflicting_columns(make_df(spark, list(enumerate(texts))))
    model = fit_quality(train_df, max_examples=150)
    clean_rows = [
        (None, generate_text("new")),
        (None, generate_text("new")),
        (1, generate_text("long", 50_000)),
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [*clean_rows, (2, generate_uppercase_text("new")), (3, None), (4, "")],
        )
    )
    assert model.clean(docs_df).columns == docs_df.columns
    assert to_multiset(model.clean(docs_df).select("doc_id", "text")) == to_multiset(
        clean_rows
    )


def test_duplicates_do_not_change_sample(spark):
    docs_df = make_df(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(1000)]
    )
    sample = to_multiset(sample_distinct_texts(docs_df, 100, out_of=1000))
    assert 70 <= sample.total() <= 130
    duplicates_df = make_df(
        spark, [(doc_id, *min(sample)) for doc_id in range(1000, 6000)]
    )
    assert (
        to_multiset(
            sample_distinct_texts(docs_df.union(duplicates_df), 100, out_of=1000)
        )
        == sample
    )


def test_rejects_low_quality_documents_in_larger_corpus(spark, sample_data):
    scores_df = jobs.quality_scores(spark, str(sample_data / "sf0.1"))
    predictions = dict(collect_tuples(scores_df.drop("score")))
    labels = read_rows(sample_data / "sf0.1", "labels")
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"]]) > 0.99
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.04
    )
