"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

A seed lexicon is expanded using term and label co-occurrence counts computed in Spark. Applying a
lexicon to the documents it was built from would leak their labels, so training features use
out-of-fold lexicons. Calibration is likewise fitted on out-of-fold tree scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from starmart.llm.boosting import BoostedTrees, IsotonicMap
from starmart.llm.columns import null_to_empty
from starmart.llm.texts import list_array, apply_text_udf
from starmart.llm.toxicity_features import INSULTS, Terms, dense_features, build_lexicon
from starmart.sources.scratch import materialize, temporary_tables

_NUM_FOLDS = 5

# Minimum log-likelihood ratio with the toxic label for a term to enter each learned lexicon.
_EVIDENCE_THRESHOLDS = (4.0, 6.0, 10.0, 25.0)
_MIN_PRECISION = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that uses only text features."""

    lexicons: Sequence[np.ndarray]
    trees: BoostedTrees
    calibration: IsotonicMap

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, or 0 if null, empty or blank."""
        lexicons = self.lexicons
        trees = self.trees
        calibration = self.calibration

        def score_batch(texts: list[bytes]) -> pa.Array:
            probabilities = calibration(trees.margins(dense_features(texts, lexicons)))
            return pa.array(
                probabilities * [bool(t.strip()) for t in texts], pa.float64()
            )

        return apply_text_udf(score_batch, "double", text)

    def clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows whose `text` scores below `threshold`, preserving duplicates and columns."""
        return docs.filter(self.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model on `docs` (doc_id, text) and binary `labels` (doc_id, toxic).

    At most `max_examples` labelled ids are sampled by hash, and at most `max_terms` lexicon terms
    are learned; these limits bound all data collected to the driver. Labels other than 0 or 1, null
    ids and extra columns are ignored. Duplicate texts become one example, which is toxic if any of
    its labels is. An id with several texts uses the lexicographically greatest. If there are no
    toxic examples, every text scores 0.
    """
    with temporary_tables(docs.sparkSession):
        examples = materialize(
            _sample_labelled_examples(docs, labels, max_examples), "examples"
        )
        class_sizes = np.array(examples.agg(_counts_by_fold()).first()[0]).reshape(
            _NUM_FOLDS, 2
        )
        terms, counts = _count_candidate_terms(examples, max_terms)

        def build_lexicons(mask: np.ndarray) -> list[np.ndarray]:
            llr = _log_likelihood_ratio(
                counts[:, mask].sum(axis=1), class_sizes[mask].sum(axis=0)
            )
            seeds = build_lexicon(insults)
            return [
                seeds,
                *(
                    np.union1d(seeds, terms[llr >= min_llr])
                    for min_llr in _EVIDENCE_THRESHOLDS
                ),
            ]

        all_folds = np.arange(_NUM_FOLDS)
        fold_lexicons = [build_lexicons(all_folds != fold) for fold in all_folds]
        x, y, folds = _collect_training_data(examples, fold_lexicons)

    oof_margins = np.zeros(len(x))
    for holdout in (folds == fold for fold in np.unique(folds)):
        oof_margins[holdout] = BoostedTrees.fit(x[~holdout], y[~holdout]).margins(
            x[holdout]
        )
    calibration = (
        IsotonicMap.fit(oof_margins, y) if len(x) else IsotonicMap(*np.zeros((2, 1)))
    )
    return ToxicityModel(build_lexicons(all_folds), BoostedTrees.fit(x, y), calibration)


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    any_toxic = F.max("toxic").alias("toxic")
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(any_toxic)
        .withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))
    )


def _counts_by_fold() -> Column:
    """Build an aggregate of the (clean, toxic) row counts per fold, flattened into one array."""
    bucket = 2 * col("fold") + col("toxic")
    return array(*(count_if(bucket == i) for i in range(2 * _NUM_FOLDS)))


def _count_candidate_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms associated with toxic documents and their counts by fold and label.

    The filter is looser than the lexicon criteria because a term may score higher on a subset of
    the folds than on all of them.
    """
    terms = apply_text_udf(
        lambda texts: list_array(Terms(texts).vocabularies()), "array<bigint>", "text"
    )
    candidates = (
        examples.select("fold", "toxic", terms.alias("terms"))
        .select("fold", "toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            _counts_by_fold().alias("counts"),
            F.sum("toxic").alias("hits"),
            avg("toxic").alias("precision"),
        )
        .filter((col("hits") > 1) & (col("precision") >= 0.7 * _MIN_PRECISION))
        .orderBy(desc("hits"), "term")
        .limit(max_terms)
        .collect()
    )
    return (
        np.array([row.term for row in candidates], np.int64).view(np.uint64),
        np.array([row.counts for row in candidates], int).reshape(-1, _NUM_FOLDS, 2),
    )


def _log_likelihood_ratio(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood ratio of each term's label distribution against the class prior.

    Terms whose precision is below _MIN_PRECISION or the toxic base rate score 0.
    """
    class_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    prior = (class_sizes + 1) / (class_sizes.sum() + 2)
    llr = (counts * np.log(np.where(counts > 0, class_probs / prior, 1))).sum(axis=1)
    return np.where(class_probs[:, 1] >= max(_MIN_PRECISION, prior[1]), llr, 0)


def _collect_training_data(
    examples: DataFrame, fold_lexicons: list[list[np.ndarray]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, labels and folds, sorted so their order is independent of partitioning."""
    n_features = dense_features([b""], fold_lexicons[0]).shape[1]

    def extract_features(texts: list[bytes], folds: list[int]) -> pa.Array:
        rows = np.empty((len(texts), n_features))
        for fold in set(folds):
            indices = np.flatnonzero(np.equal(folds, fold))
            rows[indices] = dense_features(
                [texts[i] for i in indices], fold_lexicons[fold]
            )
        return pa.array(list(rows), pa.list_(pa.float64()))

    features = apply_text_udf(extract_features, "array<double>", "text", col("fold"))
    collected = examples.select(features, "toxic", "fold").collect()
    matrix = np.array(sorted([*row, label, fold] for row, label, fold in collected))
    matrix = matrix.reshape(-1, n_features + 2)
    return matrix[:, :n_features], matrix[:, n_features], matrix[:, n_features + 1]
