"""Shingle sets and their bottom-k sketches (Broder, "On the resemblance and containment of
documents", 1997). A sketch holds the k smallest values of a single hash function.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starmart.llm.texts import TokenizedTexts, sorted_distinct


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingles have Jaccard similarity >= `threshold`.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one
    shingle uses all its words as a single shingle. `miss_rate` bounds the sketch false negative
    rate for a pair exactly at the threshold; the rate drops sharply at higher similarities.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    sketch_size: int = 64
    miss_rate: float = 1e-9

    @cached_property
    def least_shared(self) -> int:
        """Minimum overlap a candidate pair needs in a full union sketch, given `miss_rate`."""
        k, p = self.sketch_size, self.threshold
        pmf = (comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        min_shared = sum(cdf <= self.miss_rate for cdf in accumulate(pmf))
        if not min_shared:
            raise ValueError("this threshold and miss rate need a larger sketch")
        return min_shared

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 63-bit shingle hashes. The first k are its sketch."""
        tokens = TokenizedTexts.of([text.lower() for text in texts])
        hashes = tokens.hashes()
        starts, shingles = tokens.windows(hashes, self.shingle_words)
        shingle_sets = np.split(shingles, np.cumsum(tokens.tally(starts))[:-1])
        ends = np.cumsum(tokens.counts)
        for text_idx in np.flatnonzero(
            (tokens.counts > 0) & (tokens.counts < self.shingle_words)
        ):
            word_hashes = hashes[
                ends[text_idx] - tokens.counts[text_idx] : ends[text_idx]
            ]
            shingle_sets[text_idx] = np.array(
                [xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        return [sorted_distinct(values >> np.uint64(1)) for values in shingle_sets]

    def sketch_matrix(self, shingle_sets: pa.ListArray) -> np.ndarray:
        """Return one NaN-padded sketch per row. Casting to float32 preserves order and equality."""
        offsets = shingle_sets.offsets.to_numpy()
        indices = offsets[:-1, None] + np.arange(self.sketch_size, dtype=np.int32)
        in_bounds = indices < offsets[1:, None]
        matrix = np.full(indices.shape, np.nan, np.float32)
        matrix[in_bounds] = shingle_sets.values.to_numpy()[indices[in_bounds]]
        return matrix

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of sketches is a candidate match, based on their union sketch.

        The k smallest values across both sketches are a uniform sample of the set union, and a
        sampled value is in the intersection if it appears in both sketches. A union with fewer than
        k values is fully represented, so its similarity is computed directly.
        """
        merged = np.sort(np.hstack([left, right]), axis=1)
        is_shared = merged[:, 1:] == merged[:, :-1]
        is_new_value = merged[:, 1:] > merged[:, :-1]
        rank = 1 + np.cumsum(is_new_value, axis=1, dtype=np.int32)
        overlap = np.count_nonzero(is_shared & (rank <= self.sketch_size), axis=1)
        union = rank[:, -1]
        return np.where(
            union < self.sketch_size,
            self.is_reached(overlap, union),
            overlap >= self.least_shared,
        )

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
