"""Test vectorized text operations against pure Python reference implementations."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.texts import ByteCounts, TokenizedTexts, lookup_hashes

WORD = st.sampled_from(
    ["a", "a\x00", "é", "abcdefgh", "abcdefghi", "y" * 64, "y" * 65, "y" * 66]
)
TEXT = st.lists(WORD | st.sampled_from([" ", " ", " ", "\n", "\v"]), max_size=40).map(
    "".join
)
BATCH = st.lists((TEXT | st.text()).map(str.encode), max_size=5)
TWO_WORD_TEXT = st.lists(st.sampled_from([b"a", b"b"]), max_size=14)


@settings(deadline=None, database=None)
@given(BATCH)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    tokenized = TokenizedTexts.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )
    visible_counts = [len(b"".join(text.split()).decode()) for text in texts]
    assert ByteCounts(texts).visible_characters().tolist() == visible_counts


@settings(deadline=None, database=None)
@given(st.lists(TWO_WORD_TEXT, max_size=4), st.integers(1, 4))
def test_repeated_ngrams_do_not_cross_text_boundaries(texts, n):
    def count_repeated_tokens(tokens):
        ngrams = [
            tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
        ]
        counts = Counter(ngrams)
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return len({start + offset for start in starts for offset in range(n)})

    tokenized = TokenizedTexts.of([b" ".join(text) for text in texts])
    assert tokenized.repeated(tokenized.hashes(), n).tolist() == list(
        map(count_repeated_tokens, texts)
    )


def test_hash_lookup_ignores_low_bit_collisions():
    known = np.array([5, 9], np.uint64)
    hashes = np.array([9, 5 + 2**40, 5, 7], np.uint64)
    assert [indices.tolist() for indices in lookup_hashes(hashes, known)] == [
        [0, 2],
        [1, 0],
    ]
    assert lookup_hashes(hashes, known[:0])[0].tolist() == []
