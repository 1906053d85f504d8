"""A document quality classifier trained with weak supervision, without manual labels.

Heuristic labellers vote on every document, and a label model turns their votes into soft labels.
These train a logistic regression on hashed words and word shapes, which also generalizes to
documents where the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.boosting import sigmoid
from starmart.llm.texts import NON_ASCII, TokenizedTexts, mix64, apply_text_udf
from starmart.llm.weak_labels import LABELLERS, Labeller, LabelModel, votes
from starmart.sources.scratch import materialize, temporary_tables

# With many more features, most would be rare in the sample and training would converge slowly.
_NUM_FEATURES = 1 << 12
_MAX_SHAPE_LENGTH = 8

# Character classes for word shapes: uppercase, digit and lowercase (including non-ASCII bytes).
_CHAR_CLASS_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + NON_ASCII,
    b"A" * 26 + b"0" * 10 + b"a" * (26 + len(NON_ASCII)),
)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null, empty or blank."""
        weights, intercept = self.weights, self.intercept

        def score_batch(texts: list[bytes]) -> pa.Array:
            rows, cols, values = _hashed_features(texts)
            margins = intercept + np.bincount(rows, weights[cols] * values, len(texts))
            return pa.array(
                sigmoid(margins) * (np.bincount(rows, minlength=len(texts)) > 0)
            )

        return apply_text_udf(score_batch, "double", text)

    def clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return rows whose `text` scores at least `threshold`, keeping duplicates and all columns."""
        return docs.where(self.score("text") >= threshold)


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train a quality model on the `text` column. Other columns are ignored.

    The label model is fitted to the votes on all rows, including duplicates, aggregated into at most
    3^len(labellers) counts. The classifier is trained on the cluster using up to about
    `max_examples` distinct texts. Texts on which all labellers abstain, such as null or empty ones,
    are excluded. If none remain, the model scores 0.5 for every text that contains a word.
    """

    def compute_votes(texts: list[bytes]) -> pa.Array:
        return pa.array(votes(texts, labellers).tolist(), pa.list_(pa.int8()))

    votes_df = docs.select(
        apply_text_udf(compute_votes, "array<tinyint>", "text").alias("votes")
    )
    pattern_counts = sorted(
        row for row in votes_df.groupBy("votes").count().collect() if any(row.votes)
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts], int)
    label_model = LabelModel.fit(patterns, counts)

    def compute_soft_labels(texts: list[bytes]) -> pa.Array:
        vote_matrix = votes(texts, labellers)
        return pa.array(
            label_model.posterior(vote_matrix), mask=~vote_matrix.any(axis=1)
        )

    examples = sample_distinct_texts(
        docs, max_examples, out_of=int(counts.sum())
    ).select(
        apply_text_udf(compute_soft_labels, "double", "text").alias("good"),
        apply_text_udf(_feature_vectors, VectorUDT(), "text").alias("features"),
    )
    with temporary_tables(docs.sparkSession):
        return QualityModel(
            label_model,
            *_fit_logistic_regression(materialize(examples.dropna(), "examples")),
        )


def sample_distinct_texts(docs: DataFrame, sample_size: int, out_of: int) -> DataFrame:
    """Sample distinct texts by hash, at a rate of about `sample_size` / `out_of`.

    Duplicates share a hash and are sampled together, so without deduplication a frequently repeated
    text could dominate the sample.
    """
    is_sampled = pmod(xxhash64("text"), lit(out_of + 1)) <= sample_size
    return docs.where(is_sampled).select("text").distinct()


def _fit_logistic_regression(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on soft labels by expanding each example into weighted positive and negative rows."""
    if examples.isEmpty():
        return np.zeros(_NUM_FEATURES), 0.0
    weighted_examples = examples.selectExpr(
        "features", "stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1e-4,
        standardization=False,
        maxIter=30,
        family="binomial",
    )
    model = estimator.fit(weighted_examples)
    return model.coefficients.toArray(), model.intercept


def _hashed_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in sparse COO format: (text index, feature index, value).

    Values are square roots of relative frequencies, so each row has unit L2 norm. Each word
    contributes one feature for itself and one for its shape: its length, whether it repeats the
    previous word, and the character classes of its first byte and last two bytes.
    """
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    shapes = 2 * np.minimum(words.lengths, _MAX_SHAPE_LENGTH).astype(
        np.uint64
    ) + words.echoes(hashes)
    for offsets in (0, words.lengths - 2, words.lengths - 1):
        shapes = (
            shapes << np.uint64(8)
            | np.frombuffer(_CHAR_CLASS_TABLE, np.uint8)[words.bytes_at(offsets)]
        )
    cols = (np.stack([hashes, mix64(shapes)]) % np.uint64(_NUM_FEATURES)).astype(
        np.int64
    )
    flat_indices, counts = np.unique(
        words.owners * _NUM_FEATURES + cols, return_counts=True
    )
    rows, cols = np.divmod(flat_indices, _NUM_FEATURES)
    return rows, cols, np.sqrt(counts / (2 * words.counts[rows]))


def _feature_vectors(texts: list[bytes]) -> pa.Array:
    """Return `_hashed_features` in Spark's sparse vector layout."""
    rows, cols, values = _hashed_features(texts)
    split_points = np.searchsorted(rows, np.arange(1, len(texts)))
    vectors = zip(
        np.split(cols.astype(np.int32), split_points), np.split(values, split_points)
    )
    return pa.array(
        [(0, _NUM_FEATURES, *vector) for vector in vectors], to_arrow_type(VectorUDT())
    )
