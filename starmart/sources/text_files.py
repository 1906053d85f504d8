"""Read CSV files of any size in parallel as DataFrames of numbered lines and records.

A large file may also be delivered in parts: a folder `file_name=<name>` is treated as one file,
made up of the files below it in path order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
)

from starmart.functions.csv_fields import Dialect
from starmart.operators.joins import lookup_join
from starmart.session import session_settings
from starmart.sources import files
from starmart.sources.scratch import materialize

_SPLIT_KEY = ["_path", "_split_start"]
_FRAGMENT_COLUMNS = ["file_name", "record_no", "line_no", "line_text"]
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_LINES_PER_BLOCK = 1_000_000
_PAGE_BITS = 6


def read_lines(
    spark: SparkSession, location: str, keep_carriage_return: bool = False
) -> DataFrame:
    """Read a file, folder or glob as lines with file_name, line_text and scan position columns.

    Materialize the result, or a row-wise transformation of it, before calling `number_lines`.
    """
    text_df = _read_text(spark.read, location)
    return text_df.select(
        _file_name(text_df, _distinguishing_depth(text_df.inputFiles())),
        (
            text_df.value if keep_carriage_return else _without_line_end(text_df.value)
        ).alias("line_text"),
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split_start"),
        monotonically_increasing_id().alias("_position"),
    )


def stream_lines(spark: SparkSession, location: str, files_per_batch: int) -> DataFrame:
    """Stream the lines of files arriving in a folder as file_name and line_text."""
    text_df = _read_text(files.stream_reader(spark, files_per_batch), location)
    return text_df.select(
        _file_name(text_df, 1), _without_line_end(text_df.value).alias("line_text")
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Convert scan positions to a 1-based line_no within each file.

    Positions are consecutive within a split, so only one row per split is shuffled.
    """
    return _apply_split_offsets(
        lines_df, _compute_split_offsets(_count_lines(lines_df))
    )


@contextmanager
def read_records(
    spark: SparkSession,
    location: str,
    dialect: Dialect,
    max_text_bytes: int | None = None,
) -> Iterator[DataFrame]:
    """Yield CSV records, allowing multiline quoted fields, for use inside the `with` block.

    The columns are file_name, record_no (the record's first line number), record_text and `lines`
    (its line count). Spark's `multiLine` option would read each file in a single task. Here files
    are split as usual, and only the lines of multiline records are materialized and shuffled.

    Two stray quotes can enclose most of a file. If no column allows more than `max_text_bytes`, a
    field with more lines than that is either invalid or unused regardless of content, so its excess
    lines are skipped. Likewise, one malformed line represents all the others in its record.
    """
    # Every scan must produce the same splits, even if executors are added or removed in between.
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_MIN_PARTITIONS_SETTING: str(min_partitions)}):
        lines_df = _with_quote_transitions(
            read_lines(spark, location, keep_carriage_return=True), dialect
        )
        transition = when(
            col("is_turn"), struct("line_text", "opens", "closes", "_position")
        )
        counts_df = materialize(
            _count_lines(lines_df, transition.alias("turn")), "counts"
        )
        offsets_df = _compute_split_offsets(counts_df)
        transitions_df = counts_df.filter("turn IS NOT NULL").select(
            "file_name", *_SPLIT_KEY, "turn.*"
        )
        transitions_df = materialize(
            _assign_records(_apply_split_offsets(transitions_df, offsets_df), dialect),
            "turns",
        )

        remaining_df = _apply_split_offsets(lines_df, offsets_df).filter("NOT is_turn")
        fragments_df = transitions_df.select(_FRAGMENT_COLUMNS)
        ranges_df = materialize(_find_quoted_ranges(transitions_df), "stretches")
        if not ranges_df.isEmpty():
            remaining_df = _join_quoted_ranges(remaining_df, ranges_df)
            quoted_df = remaining_df.filter("record_no IS NOT NULL")
            fragments_df = fragments_df.union(
                _filter_significant_lines(quoted_df, dialect, max_text_bytes)
            )
            remaining_df = remaining_df.filter("record_no IS NULL")
        records_df = materialize(_assemble_records(fragments_df), "records").union(
            remaining_df.select("file_name", "line_no", "line_text", lit(1))
        )
        yield records_df.withColumn(
            "record_text", _without_line_end(records_df.record_text)
        )


def _count_lines(lines_df: DataFrame, *extra_group_cols: Column) -> DataFrame:
    agg_exprs = F.count("*").alias("lines"), F.min("_position").alias("first")
    return lines_df.groupBy("file_name", *_SPLIT_KEY, *extra_group_cols).agg(*agg_exprs)


def _compute_split_offsets(counts_df: DataFrame) -> DataFrame:
    """Compute the per-split offset that converts a scan position to a line number."""
    running_window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEY)
    lines_before = F.sum("lines").over(running_window) - col("lines")
    offsets_df = (
        counts_df.groupBy("file_name", *_SPLIT_KEY)
        .agg(F.sum("lines").alias("lines"), F.min("first").alias("first"))
        .select(*_SPLIT_KEY, (lines_before - col("first") + 1).alias("_shift"))
    )
    return materialize(offsets_df, "splits")


def _apply_split_offsets(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    line_no = col("_position") + col("_shift")
    numbered_df = lookup_join(lines_df, offsets_df, _SPLIT_KEY).withColumn(
        "line_no", line_no
    )
    return numbered_df.drop(*_SPLIT_KEY, "_position", "_shift")


def _with_quote_transitions(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Flag quote transitions (is_turn): lines that can open a quoted field, close one, or both."""
    has_quote = lines_df.line_text.contains(dialect.quote)
    line = _without_line_end(lines_df.line_text)
    reopens_quote = (
        has_quote & dialect.keeps_quote_open(line) & ~dialect.stays_in_field(line)
    )
    return lines_df.withColumns(
        {
            "opens": has_quote & dialect.opens_quote(line),
            "closes": has_quote & dialect.closes_quote(line),
        }
    ).withColumn("is_turn", col("opens") | col("closes") | reopens_quote)


def _find_quoted_ranges(transitions_df: DataFrame) -> DataFrame:
    """Return the line ranges between a record's transitions, exploded by range-join bin (page)."""
    pages = sequence(shiftright("first", _PAGE_BITS), shiftright("last", _PAGE_BITS))
    return (
        transitions_df.filter("record_no < line_no AND turn_before + 1 < line_no")
        .selectExpr(
            "file_name AS file",
            "record_no",
            "turn_before + 1 first",
            "line_no - 1 last",
        )
        .withColumn("page", explode(pages))
    )


def _join_quoted_ranges(lines_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    page_condition = f"file_name = file AND shiftright(line_no, {_PAGE_BITS}) = page"
    return lines_df.join(
        ranges_df, expr(f"{page_condition} AND line_no BETWEEN first AND last"), "left"
    )


def _filter_significant_lines(
    quoted_df: DataFrame, dialect: Dialect, max_text_bytes: int | None
) -> DataFrame:
    """Keep the quoted lines that can affect a load, collapsing malformed ones to a lone quote."""
    is_text = dialect.stays_in_field(col("line_text"))
    if max_text_bytes is not None:
        quoted_df = quoted_df.filter(
            ~is_text | (col("line_no") <= col("first") + max_text_bytes)
        )
    line_no = when(is_text, col("line_no")).otherwise(col("first"))
    text = when(is_text, col("line_text")).otherwise(dialect.quote)
    return (
        quoted_df.withColumns({"line_no": line_no, "line_text": text})
        .select(_FRAGMENT_COLUMNS)
        .distinct()
    )


def _assemble_records(fragments_df: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    return fragments_df.groupBy("file_name", "record_no").agg(
        array_join(sorted_lines, "\n").alias("record_text"),
        (F.max("line_no") - col("record_no") + 1).alias("lines"),
    )


def _assign_records(transitions_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Add record_no and turn_before (the previous transition's line number) to transition lines.

    Whether such a line starts inside quotes depends on all earlier ones. Each block of lines is
    therefore evaluated for both initial states, outside and inside quotes; a pass over one row per
    block then resolves the actual state. A line that is not a valid continuation of an open field
    starts a new record, which leaves the previous record detectably malformed.
    """
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    can_continue = col("closes") | dialect.keeps_quote_open(col("line_text"))
    line_states_df = _track_quotes(
        transitions_df.withColumn("block", floor(col("line_no") / _LINES_PER_BLOCK)),
        block_window,
        from_outside=col("opens"),
        from_inside=~col("closes"),
    )
    state_cols = {}
    for case, entered_inside in (("outside", False), ("inside", True)):
        in_quotes = _starts_inside(lit(entered_inside))
        new_record_start = when(~(in_quotes & can_continue), col("line_no"))
        state_cols[f"start_from_{case}"] = F.max(new_record_start).over(block_window)
        state_cols[f"open_from_{case}"] = when(in_quotes, ~col("closes")).otherwise(
            col("opens")
        )
    line_states_df = line_states_df.withColumns(
        {**state_cols, "turn_before": lag("line_no").over(block_window)}
    )

    file_window = Window.partitionBy("file_name").orderBy("block")
    block_ends_df = line_states_df.groupBy("file_name", "block").agg(
        F.max("line_no").alias("last_turn"),
        *(max_by(name, "line_no").alias(name) for name in state_cols),
    )
    record_start = when(col("entered_inside"), col("start_from_inside"))
    record_start = record_start.otherwise(col("start_from_outside"))
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_cols = [
        F.max(record_start).over(preceding_window).alias("carried_start"),
        lag("last_turn").over(file_window).alias("carried_turn"),
    ]
    block_states_df = (
        _track_quotes(
            block_ends_df,
            file_window,
            col("open_from_outside"),
            col("open_from_inside"),
        )
        .withColumn("entered_inside", _starts_inside(lit(False)))
        .select("file_name", "block", "entered_inside", *carryover_cols)
    )
    record_no = coalesce(record_start, "carried_start").alias("record_no")
    prev_transition = coalesce("turn_before", "carried_turn").alias("turn_before")
    return line_states_df.join(block_states_df, ["file_name", "block"]).select(
        *transitions_df.columns, record_no, prev_transition
    )


def _track_quotes(
    df: DataFrame, window: WindowSpec, from_outside: Column, from_inside: Column
) -> DataFrame:
    """Add the quote state columns that `_starts_inside` needs.

    `from_outside` and `from_inside` say whether a row ends inside quotes for each starting state.
    A row either forces the state, flips it or preserves it. The state before a row is therefore the
    last forced state with all later flips applied.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    forced_state = when(from_outside == from_inside, from_outside)
    flip_count = count_if(from_outside & ~from_inside).over(preceding_window)
    return df.withColumn("flipped", flip_count % 2 == 1).withColumn(
        "anchor",
        last(forced_state != col("flipped"), ignorenulls=True).over(preceding_window),
    )


def _starts_inside(initial_state: Column) -> Column:
    return coalesce("anchor", initial_state) != col("flipped")


def _read_text(reader, location: str) -> DataFrame:
    """Read text with LF as the only line separator, preserving carriage returns within a line."""
    text_df = reader.text(location, lineSep="\n")
    if dict(text_df.dtypes).get("file_name", "string") != "string":
        return reader.schema("value string, file_name string").text(
            location, lineSep="\n"
        )
    return text_df


def _without_line_end(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _file_name(text: DataFrame, depth: int) -> Column:
    if "file_name" in text.columns:
        return coalesce("file_name", lit("")).alias("file_name")
    name = substring_index("_metadata.file_path", "/", -depth)
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name).alias("file_name")


def _distinguishing_depth(paths: list[str]) -> int:
    """Count the trailing segments needed to tell paths apart, e.g. `a/sales.csv`, `b/sales.csv`."""
    unique_paths = set(paths)
    return next(
        depth
        for depth in count(1)
        if len({tuple(path.split("/")[-depth:]) for path in unique_paths})
        == len(unique_paths)
    )
