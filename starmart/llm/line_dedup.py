"""Deduplicate lines shared by many documents, using only built-in Spark functions.

Lines are shuffled as 128-bit hashes. These are range-partitioned with a secondary sort by document
and position, so each line's occurrences are processed in order, starting with the one to keep. The
result is one compressed bitmap per document rather than text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    dense_rank,
    desc_nulls_last,
    first,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.columns import (
    DOCUMENT_KEY,
    ascii_lower,
    bind_once,
    document_key,
    join_by_document,
    null_to_empty,
    with_row_struct,
)
from starmart.operators.joins import find_hot_keys
from starmart.sources.scratch import materialize, temporary_tables

_WHITE_SPACE = " \t\n\v\f\r"
_LINE_HASH_COLUMNS = ["high", "low"]


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return doc_id, text_hash and `keep` for each document (doc_id, text) with lines to drop.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A to Z. A normalized line of at least `min_length` code points that appears in at least
    `min_docs` documents is kept only in the one with the largest doc_id, including any repeats
    there. Rows that share a doc_id count as one document, and null sorts as the smallest id.

    `keep` is a run-length encoded bitmap over the lines: the (first, length) runs to retain.
    """
    with temporary_tables(docs.sparkSession) as save_result:
        occurrences = materialize(_explode_lines(docs, min_length), "lines")
        duplicates = _find_duplicate_occurrences(occurrences, min_docs)
        keep_runs = _ranges_between(sort_array(collect_set("position")), col("n_lines"))
        bitmaps = duplicates.groupBy(*DOCUMENT_KEY, "n_lines").agg(
            keep_runs.alias("keep")
        )
        return save_result(bitmaps.drop("n_lines"), "bitmaps")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap.

    Returns `row` (a struct of the input columns), doc_id, n_lines, n_dropped and kept_text per input
    row. Null or empty text counts as one empty line. If every line is dropped, kept_text is empty.
    """
    joined = join_by_document(with_row_struct(docs, *document_key()), bitmaps)

    def filter_lines(lines: Column) -> Column:
        line_slices = transform(
            "keep", lambda run: F.slice(lines, run["first"] + 1, run["length"])
        )
        return bind_once(
            coalesce(flatten(line_slices), lines),
            lambda kept_lines: struct(
                F.size(lines).cast("bigint").alias("n_lines"),
                (F.size(lines) - F.size(kept_lines)).cast("bigint").alias("n_dropped"),
                array_join(kept_lines, "\n").alias("kept_text"),
            ),
        )

    return joined.select(
        "row",
        "doc_id",
        inline(transform(array(_split_lines("row.text")), filter_lines)),
    )


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_docs: int = 5
) -> DataFrame:
    """Deduplicate lines with `build_keep_bitmaps`, preserving all rows, columns and null texts."""
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_docs))
    text = when(isnotnull("row.text"), col("kept_text"))
    return deduplicated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _split_lines(column_name: str) -> Column:
    return split(null_to_empty(column_name), "\n")


def _explode_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row with the hash of each line whose trimmed length is at least `min_length`.

    The `inline` generator prevents the text hash from being recomputed for every line.
    """
    doc_struct = struct(*document_key(), _split_lines("text").alias("lines"))
    lines = docs.select(inline(array(doc_struct))).select(
        *DOCUMENT_KEY,
        F.size("lines").alias("n_lines"),
        posexplode("lines").alias("position", "line"),
    )
    return (
        lines.withColumn("line", btrim("line", lit(_WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .withColumn("line", ascii_lower(col("line")))
        .withColumns({"high": xxhash64("line"), "low": xxhash64(lit(1), "line")})
        .drop("line")
    )


def _find_duplicate_occurrences(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Return occurrences of lines in at least `min_docs` documents, except under the largest doc_id.

    Hot keys are split by document to avoid partition skew. A window cannot span those slices, so
    each hot key's largest doc_id and document count are pre-aggregated and broadcast.
    """
    is_hot_key = xxhash64(*_LINE_HASH_COLUMNS).isin(
        list(find_hot_keys(occurrences, _LINE_HASH_COLUMNS))
    )
    doc_struct = struct("doc_id")
    hot_key_stats = (
        occurrences.filter(is_hot_key)
        .groupBy(_LINE_HASH_COLUMNS)
        .agg(
            F.max(doc_struct).alias("first"),
            count_distinct(doc_struct).alias("documents"),
        )
    )
    sliced = occurrences.join(
        broadcast(hot_key_stats), _LINE_HASH_COLUMNS, "left"
    ).withColumn("slice", when(is_hot_key, col("doc_id")))
    partition_cols = [*_LINE_HASH_COLUMNS, "slice"]
    sort_order = desc_nulls_last("doc_id")
    running_window = Window.partitionBy(partition_cols).orderBy(sort_order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced.repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, sort_order, "position")
        .withColumn("first", coalesce("first", first(doc_struct).over(running_window)))
        .withColumn("seen", dense_rank().over(running_window))
        .withColumn("documents", coalesce("documents", F.max("seen").over(full_window)))
        .filter((col("documents") >= min_docs) & (doc_struct != col("first")))
    )


def _ranges_between(positions: Column, size: Column) -> Column:
    """Return the (first, length) runs covering 0 to `size` - 1, excluding the sorted `positions`."""
    runs = zip_with(
        concat(array(lit(-1)), positions),
        concat(positions, array(size)),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("first"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
