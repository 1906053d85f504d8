"""Test the toxicity model on unseen texts. Toxic examples are synthetic."""

from zlib import crc32

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.boosting import BoostedTrees, IsotonicMap
from starmart.llm.toxicity import fit_toxicity
from starmart.llm.toxicity_features import dense_features, build_lexicon
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def test_every_document_gets_a_probability(result_of, corpus):
    rows = collect_tuples(result_of(jobs.toxicity_scores))
    docs = read_rows(corpus, "documents")
    assert sorted(row[0] for row in rows) == [doc["doc_id"] for doc in docs]
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            is_held_out(doc_id),
            score >= 0.5,
        ) and 0 <= score <= 1


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_data):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(sample_data / "sf0.1", "labels")
    }
    scores = (
        jobs.toxicity_scores(spark, str(sample_data / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    labelled = [
        (labels[row.doc_id], row.score) for row in scores if row.doc_id in labels
    ]
    y_true, y_score = np.array(labelled).T
    assert y_true[y_score >= 0.5].mean() > 0.97
    assert (y_score[y_true == 1] >= 0.5).mean() > 0.9
    assert ((y_score - y_true) ** 2).mean() < 0.01


def test_held_out_labels_do_not_leak_into_scores(
    spark, awkward_corpus, run_on_corpora, tmp_path
):
    tables = {name: read_rows(awkward_corpus, name) for name in ("documents", "labels")}
    for row in tables["labels"]:
        row["toxic"] ^= is_held_out(row["doc_id"])
    rows = {
        name: [tuple(row.values()) for row in table] for name, table in tables.items()
    }
    baseline = run_on_corpora(jobs.toxicity_scores)[awkward_corpus].result()
    assert to_multiset(
        jobs.toxicity_scores(spark, write_corpus(tmp_path, **rows))
    ) == to_multiset(baseline)


def test_learns_unknown_toxic_term_from_bounded_sample(spark):
    texts = [
        generate_text(doc_id) + " zorblax" * (doc_id % 4 == 0) for doc_id in range(400)
    ]
    train_df = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (1, texts[1]), (None, "x")])
    )
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    model = fit_toxicity(
        train_df, make_df(spark, labels, LABELS_SCHEMA), max_examples=200
    )
    clean_rows = [
        (1, text)
        for text in [*EDGE_CASE_TEXTS, generate_text("new"), generate_text("new")]
    ]
    toxic_rows = [
        (2, f"{generate_text('new')} {word}") for word in ("ZORBLAX!", "z0rbl@x")
    ]
    input_df = with_conflicting_columns(make_df(spark, clean_rows + toxic_rows))
    assert model.clean(input_df).columns == input_df.columns
    assert to_multiset(model.clean(input_df).select("doc_id", "text")) == to_multiset(
        clean_rows
    )


def test_dense_features_match_expected_values():
    texts = [b"YOU are an 1diot!!", b"idiot a b c d e you", b"", b"you"]
    features = dense_features(texts, [build_lexicon(["idiot"])])
    assert features[0] == pytest.approx(
        [1, 0, 1 / 4, 0, 1 / 4, 1 / 4, 3 / 12, 2 / 4, 1 / 4]
    )
    assert features[1] == pytest.approx([1, 0, 1 / 7, 0, 1 / 7, 0, 0, 0, 0])
    assert not features[2].any()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    margins = BoostedTrees.fit(features[:2000], labels[:2000]).margins(features[2000:])
    assert ((margins > 0) == labels[2000:]).mean() > 0.95


def test_isotonic_calibration_pools_adjacent_violators():
    calibrate = IsotonicMap.fit(np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 1]))
    assert calibrate(np.array([-9, 1.5, 2, 3, 9])).tolist() == [0, 0.25, 0.5, 0.5, 1]
