"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy.

No ground truth is needed: accuracy is inferred from agreement between overlapping labellers (Dawid
and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm", 1979).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from starmart.llm.boosting import sigmoid
from starmart.llm.texts import (
    CONTINUATION_BYTES,
    NON_ASCII,
    ByteCounts,
    TokenizedTexts,
    marks,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior on labeller accuracy, as pseudo-counts: 7 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 7, 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Labeller:
    """Votes GOOD or BAD if one of the `signals` is in the matching range, and abstains otherwise."""

    signal: str
    good: tuple[float, float] = (np.nan, np.nan)
    bad: tuple[float, float] = (np.nan, np.nan)

    def votes(self, values: np.ndarray) -> np.ndarray:
        in_range = [
            (low <= values) & (values <= high) for low, high in (self.good, self.bad)
        ]
        return np.select(in_range, [GOOD, BAD], ABSTAIN)


# The first three detect natural prose. The rest only vote BAD or abstain, because the absence of
# one defect is weak evidence of quality.
LABELLERS = (
    Labeller("plain_words", good=(0.85, 1), bad=(0, 0.7)),
    Labeller("small_letters", good=(0.88, 1), bad=(0, 0.75)),
    Labeller("short_words", good=(0.18, 0.8), bad=(0, 0.1)),
    Labeller("symbols", bad=(0.2, np.inf)),
    Labeller("capitals", bad=(0.4, 1)),
    Labeller("exclamations", bad=(0.3, np.inf)),
    Labeller("digits", bad=(0.4, 1)),
    Labeller("echoes", bad=(0.3, 1)),
    Labeller("repetition", bad=(0.4, 1)),
)


def signals(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute language-independent rates per word or character, or NaN for texts without words."""
    words = TokenizedTexts.of(texts)
    counts = ByteCounts(texts)
    lowercase = ascii_lowercase.encode() + NON_ASCII

    def has_byte(offsets: np.ndarray | int, byte_set: bytes) -> np.ndarray:
        return marks(words.bytes_at(offsets).tobytes(), byte_set)

    hashes, last = words.hashes(), words.lengths - 1
    is_repeat = words.echoes(hashes)
    has_plain_end = has_byte(last, lowercase) | has_byte(last, b".,;:?!") & has_byte(
        last - 1, lowercase
    )
    is_plain = (
        has_byte(0, ascii_letters.encode() + NON_ASCII) & has_plain_end & ~is_repeat
    )
    n_words, n_characters = (
        np.where(words.counts > 0, size, np.nan)
        for size in (words.counts, counts.visible_characters())
    )
    return {
        "plain_words": words.tally(is_plain) / n_words,
        "small_letters": (counts.of(lowercase) - counts.of(CONTINUATION_BYTES))
        / n_characters,
        "short_words": words.tally(is_plain & (words.lengths <= 4)) / n_words,
        "symbols": counts.of(b"#*$%&|<>{}\\^~") / n_words,
        "capitals": counts.of(ascii_uppercase.encode()) / n_characters,
        "exclamations": counts.of(b"!") / n_words,
        "digits": counts.of(digits.encode()) / n_characters,
        "echoes": words.tally(is_repeat) / n_words,
        "repetition": words.repeated(hashes, 4) / n_words,
    }


def votes(texts: Sequence[bytes], labellers: Sequence[Labeller]) -> np.ndarray:
    """Build the label matrix, with one row per text and one column per labeller."""
    rates = signals(texts)
    return np.column_stack(
        [labeller.votes(rates[labeller.signal]) for labeller in labellers]
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on the distinct rows of `votes` and their counts."""
        model = cls(0.5, np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        for _ in range(_MAX_ITERATIONS):
            n_good = counts * model.posterior(patterns)
            correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (
                patterns == BAD
            )
            accuracies = (correct + _PRIOR_RIGHT) / (
                counts @ (patterns != ABSTAIN) + _PRIOR_VOTES
            )
            converged = np.allclose(accuracies, model.accuracies, rtol=0, atol=1e-8)
            model = cls((n_good.sum() + 1) / (counts.sum() + 2), accuracies)
            if converged:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, given its votes."""
        return sigmoid(
            _log_odds(self.good_share) + patterns @ _log_odds(self.accuracies)
        )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
