"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case, punctuation and whitespace. Each word n-gram in the benchmark is added to the
automaton as a pattern. Each document is scanned in a single pass without a shuffle, and matches
are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.columns import (
    DOCUMENT_KEY,
    ascii_lower,
    document_key,
    join_by_document,
    with_row_struct,
)
from starmart.llm.texts import apply_text_udf
from starmart.sources.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else 0x20 for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents (doc_id, text) for overlap with a benchmark (item_id and `text_columns`).

    Each text column, such as a question or answer, is split into n-grams of `window` words; a
    shorter text forms a single n-gram. Null texts have no words. Rows with the same item_id count
    as one item. Rows with a null item_id still produce matches but are omitted from `item_ids`.
    Other columns are ignored.

    A document is contaminated if matching n-grams cover at least `least_share` of its words.

    An automaton uses about 80 bytes of memory per pattern byte. If the patterns exceed
    `pattern_bytes`, they are matched in blocks of that size, with the same result.
    """

    benchmark: DataFrame
    text_columns: Sequence[str] = ("text",)
    window: int = 13
    least_share: Fraction = Fraction(1, 20)
    pattern_bytes: int = 1 << 22

    def report(self, docs: DataFrame) -> DataFrame:
        """Return a contamination report with one row per input row, including duplicates.

        The output columns are doc_id, n_words, n_hit, item_ids, spans and contaminated. `spans`
        lists runs of matched words as zero-based, half-open ranges of both word indices and code
        point offsets in the original text. `item_ids` are sorted lexicographically. A null or empty
        text has no words and is never contaminated.
        """
        return self._judged(docs).select(
            "doc_id",
            "hits.n_words",
            "n_hit",
            "hits.item_ids",
            "hits.spans",
            "contaminated",
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated rows, preserving all input columns."""
        return self._judged(docs).where(~col("contaminated")).select("row.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        keyed_df = with_row_struct(docs, *document_key())
        *leading_blocks, last_block = self._pattern_blocks()
        pending_df = keyed_df.withColumn(
            "hits", lit(None).cast(from_arrow_type(_HITS_TYPE))
        )
        for patterns_df in leading_blocks:
            hits_df = _scan_for_patterns(pending_df, patterns_df).where(
                size("hits.spans") > 0
            )
            hits_df = hits_df.select(*DOCUMENT_KEY, "hits").dropDuplicates(
                list(DOCUMENT_KEY)
            )
            pending_df = join_by_document(keyed_df, materialize(hits_df, "hits"))
        n_hit = expr(
            "aggregate(hits.spans, 0L, (n, s) -> n + s.end_word - s.first_word)"
        )
        scanned_df = _scan_for_patterns(pending_df, last_block).withColumn(
            "n_hit", n_hit
        )
        return scanned_df.withColumn("contaminated", self._is_contaminated())

    def _is_contaminated(self) -> Column:
        n_hit = col("n_hit")
        n_words = col("hits.n_words")
        threshold = self.least_share
        return (n_hit > 0) & (
            n_hit * threshold.denominator >= n_words * threshold.numerator
        )

    def _pattern_blocks(self) -> list[DataFrame]:
        texts_df = self.benchmark.select(
            col("item_id").cast("string"),
            explode(array(*self.text_columns)).alias("text"),
        )
        words = regexp_extract_all(
            ascii_lower(make_valid_utf8("text")), lit(_WORD_PATTERN), 0
        )
        starts = sequence(lit(1), greatest(size("words") - self.window + 1, lit(1)))
        pattern = array_join(F.slice("words", "first", self.window), " ")
        patterns_df = (
            texts_df.withColumn("words", words)
            .where(size("words") > 0)
            .withColumn("first", explode(starts))
            .select("item_id", pattern.alias("pattern"))
        )
        total_bytes = patterns_df.agg(F.sum(octet_length("pattern"))).first()[0] or 0
        n_blocks = total_bytes // self.pattern_bytes + 1
        block_id = pmod(xxhash64("item_id", "pattern"), lit(n_blocks))
        return [patterns_df.where(block_id == i).distinct() for i in range(n_blocks)]


def _scan_for_patterns(df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Scan each document for the patterns and merge the matches into the `hits` column."""
    automaton = df.sparkSession.sparkContext.broadcast(
        _build_automaton(patterns_df.collect())
    )

    def scan_batch(texts: list[bytes], prior: list[dict | None]) -> pa.Array:
        return pa.array(
            [_find_hits(automaton.value, *row) for row in zip(texts, prior)], _HITS_TYPE
        )

    hits = apply_text_udf(
        scan_batch, from_arrow_type(_HITS_TYPE), "row.text", col("hits")
    )
    return df.withColumn("hits", hits)


def _build_automaton(patterns: Iterable[tuple[str | None, str]]) -> Automaton:
    """Build an automaton mapping each pattern to its word count and the items that contain it."""
    automaton = Automaton()
    for item_id, pattern in patterns:
        words = pattern.encode().split(b" ")
        key = _join_and_pad_words(words)
        if key not in automaton:
            automaton.add_word(key, (len(words), []))
        if item_id is not None:
            automaton.get(key)[1].append(item_id)
    automaton.make_automaton()
    return automaton


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Each byte becomes one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_hits(automaton: Automaton, text: bytes, prior_hits: dict | None) -> dict:
    prior_hits = prior_hits or {"item_ids": [], "spans": []}
    item_ids = set(prior_hits["item_ids"])
    ranges = [(span["first_word"], span["end_word"]) for span in prior_hits["spans"]]
    words = text.translate(_NORMALIZATION_TABLE).split()
    normalized = _join_and_pad_words(words)
    end_word = scan_offset = 0
    for match_end, (n_words, matched_ids) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        end_word += normalized.count(" ", scan_offset, match_end)
        scan_offset = match_end
        ranges.append((end_word - n_words, end_word))
        item_ids.update(matched_ids)
    spans = _merge_and_locate_spans(ranges, text.decode()) if ranges else []
    return {"n_words": len(words), "item_ids": sorted(item_ids), "spans": spans}


def _merge_and_locate_spans(
    ranges: list[tuple[int, int]], text: str
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their offsets in the original text."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    boundaries = {idx for start, end in merged for idx in (start, end - 1)}
    words = {
        i: match
        for i, match in enumerate(re.finditer(_WORD_PATTERN, text))
        if i in boundaries
    }
    return [
        (start, end, words[start].start(), words[end - 1].end())
        for start, end in merged
    ]
