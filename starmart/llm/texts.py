"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python objects."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from starmart.llm.columns import null_to_empty

WHITE_SPACE = b" \t\n\v\f\r"
NON_WHITE_SPACE = bytes(byte for byte in range(256) if byte not in WHITE_SPACE)
NON_ASCII = bytes(range(0x80, 0x100))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"
_LONG_WORD_BYTES = 64
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    batch_fn: Callable[..., pa.Array],
    return_type: DataType | str,
    text: Column | str,
    *extra_cols: Column,
    chunk_bytes: int = 1 << 19,
) -> Column:
    """Apply `batch_fn` to a text column as an Arrow UDF, treating null texts as empty.

    `batch_fn` receives a list of complete texts as valid UTF-8 bytes, plus one list per column in
    `extra_cols`, and returns one value per text. Each call processes about `chunk_bytes` or a
    single longer text, which bounds its memory use.
    """

    def evaluate(*columns: pa.Array) -> pa.Array:
        slices = _chunk_slices(columns[0], chunk_bytes)
        chunks = ([column[rows].to_pylist() for column in columns] for rows in slices)
        values = pa.concat_arrays([batch_fn(*chunk) for chunk in chunks])
        pa.default_memory_pool().release_unused()
        return values

    _set_default_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = arrow_udf(evaluate, return_type).asNondeterministic()
    return udf(make_valid_utf8(null_to_empty(text)).cast("binary"), *extra_cols)


def struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class ByteCounts:
    """Per-text histograms of byte values."""

    def __init__(self, texts: Sequence[bytes]):
        rows = [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
        ]
        self._counts = np.array(rows, np.int64).reshape(len(texts), 256)

    def of(self, byte_set: bytes) -> np.ndarray:
        return self._counts[:, list(byte_set)].sum(axis=1)

    def visible_characters(self) -> np.ndarray:
        """Count the code points in each text, excluding ASCII whitespace."""
        return self.of(NON_WHITE_SPACE) - self.of(CONTINUATION_BYTES)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in order as offsets into a shared buffer."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], alphabet: bytes = NON_WHITE_SPACE
    ) -> TokenizedTexts:
        """Tokenize into maximal runs of bytes from `alphabet`, which must exclude whitespace."""
        data = b" ".join([b"", *texts, b" " * 8])
        in_word = marks(data, alphabet)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        counts = np.diff(np.searchsorted(starts, text_starts))
        return cls(
            data,
            starts,
            ends - starts,
            np.repeat(np.arange(len(texts)), counts),
            counts,
        )

    def tally(
        self, selection: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the per-text count or total weight of the words selected by mask or index."""
        return np.bincount(self.owners[selection], weights, minlength=len(self.counts))

    def bytes_at(self, offsets: np.ndarray | int) -> np.ndarray:
        """Return the byte at the given offset in each word."""
        return np.frombuffer(self.data, np.uint8)[self.starts + offsets]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word or its prefix, reading eight bytes at a time."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        first_block = blocks[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block ^ lengths.astype(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for word_idx, start in zip(pending, self.starts[pending]):
            hashes[word_idx] = xxh3_64_intdigest(
                self.data[start : start + lengths[word_idx]]
            )
        return hashes

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of `width` words within a text."""
        count = max(len(hashes) - width + 1, 0)
        combined = hashes[:count].copy()
        for offset in range(1, width):
            combined *= _GOLDEN_RATIO
            combined += hashes[offset : offset + count]
        ngram_starts = np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])
        return ngram_starts, mix64(combined[ngram_starts])

    def echoes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the words that repeat the previous word in the same text."""
        is_repeat = np.zeros(len(hashes), bool)
        is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
            self.owners[1:] == self.owners[:-1]
        )
        return is_repeat

    def repeated(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Count the words covered by duplicate n-grams of `width` words within each text."""
        ngram_starts, ngram_hashes = self.windows(hashes, width)
        ngram_hashes += self.owners[ngram_starts].astype(np.uint64)
        sorted_hashes = np.sort(ngram_hashes)
        duplicates = np.unique(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        ngram_starts = ngram_starts[lookup_hashes(ngram_hashes, duplicates)[0]]
        newly_covered = np.minimum(np.diff(ngram_starts, prepend=-width), width)
        return self.tally(ngram_starts, newly_covered).astype(np.int64)


def marks(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that belong to `byte_set`."""
    table = np.zeros(256, bool)
    table[list(byte_set)] = True
    return np.frombuffer(data.translate(table.tobytes()), bool)


def lookup_hashes(
    hashes: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `hashes` in `sorted_keys` and return the indices of the matches in each array."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[sorted_keys.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    key_indices = np.minimum(
        np.searchsorted(sorted_keys, hashes[candidates]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[key_indices] == hashes[candidates]
    return candidates[is_match], key_indices[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection with good avalanche behaviour."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. Several times faster than `np.unique` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert rows of 64-bit hashes to an Arrow array for an array<bigint> column."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, np.int64), *(row.view(np.int64) for row in rows)]
    )
    return pa.ListArray.from_arrays(offsets, values)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since several copies of each batch are held off-heap."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]
