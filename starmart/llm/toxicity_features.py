"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase

import numpy as np

from starmart.llm.texts import (
    NON_ASCII,
    ByteCounts,
    TokenizedTexts,
    lookup_hashes,
    sorted_distinct,
)

# Common English insults. Those of other languages and communities are learned from the labels.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb fool fuck fucking idiot idiots imbecile "
    "jerk loser losers moron morons pathetic scum shit stupid trash worthless"
).split()

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted ustedes"
).split()

# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_OBFUSCATION_PATTERN = re.compile(rb"[013457@$!*][013457@$*]?(?=[a-z])")

_LETTERS = ascii_letters.encode()
_STEM_BYTES = 5
_PROXIMITY_WINDOW = 4


class Terms:
    """Word and stem hashes for a batch of texts, after lowercasing and deobfuscation.

    A stem is a fixed-length byte prefix, which covers a word's inflected forms in most languages.
    """

    def __init__(self, texts: Sequence[bytes]):
        cleaned = [
            _OBFUSCATION_PATTERN.subn(_deobfuscate, text.decode().lower().encode())
            for text in texts
        ]
        self.disguises = np.array([count for _, count in cleaned], int)
        self.words = TokenizedTexts.of(
            [text for text, _ in cleaned], _LETTERS + NON_ASCII
        )
        self.word_hashes = self.words.hashes()
        self.stem_hashes = ~self.words.hashes(_STEM_BYTES)

    def vocabularies(self) -> list[np.ndarray]:
        """Return each text's distinct word hashes and their stems, one stem per word form."""
        hash_pairs = np.column_stack([self.word_hashes, self.stem_hashes])
        by_text = np.split(hash_pairs, np.cumsum(self.words.counts)[:-1])
        return [
            pairs[np.unique(pairs[:, 0], return_index=True)[1]].ravel()
            for pairs in by_text
        ]


def build_lexicon(words: Sequence[str]) -> np.ndarray:
    """Build a lexicon from `words` as a sorted array of distinct hashes."""
    return sorted_distinct(Terms([word.encode() for word in words]).word_hashes)


def dense_features(
    texts: Sequence[bytes], lexicons: Sequence[np.ndarray]
) -> np.ndarray:
    """Build a feature matrix with one row per text. Empty texts yield all zeros.

    The features are the count and density of word and stem matches for each lexicon; the density
    of second-person words and of lexicon words near one; and the rates of uppercase letters,
    exclamation and question marks, and obfuscated letters.
    """
    terms = Terms(texts)
    byte_counts = ByteCounts(texts)
    words = terms.words
    n_words = np.maximum(terms.words.counts, 1)
    hits = [
        lookup_hashes(hashes, lexicon)[0]
        for hashes in (terms.word_hashes, terms.stem_hashes)
        for lexicon in lexicons
    ]
    pronoun_hits = lookup_hashes(terms.word_hashes, build_lexicon(SECOND_PERSON))[0]
    targeted_hits = _filter_by_proximity(
        words, sorted_distinct(np.concatenate(hits[: len(lexicons)])), pronoun_hits
    )
    return np.column_stack(
        [
            *(words.tally(indices) for indices in hits),
            *(
                words.tally(indices) / n_words
                for indices in (*hits, pronoun_hits, targeted_hits)
            ),
            byte_counts.of(ascii_uppercase.encode())
            / np.maximum(byte_counts.of(_LETTERS), 1),
            byte_counts.of(b"!?") / n_words,
            terms.disguises / n_words,
        ]
    )


def _deobfuscate(disguise: re.Match) -> bytes:
    return disguise[0].translate(_LEETSPEAK_TABLE)


def _filter_by_proximity(
    words: TokenizedTexts, positions: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Keep the positions near an anchor in the same text. `anchors` must be sorted."""
    is_near = np.zeros(len(positions), bool)
    for shift in (-1, 0) if len(anchors) else ():
        anchor = anchors.take(np.searchsorted(anchors, positions) + shift, mode="clip")
        same_text = words.owners[anchor] == words.owners[positions]
        is_near |= same_text & (abs(anchor - positions) <= _PROXIMITY_WINDOW)
    return positions[is_near]
