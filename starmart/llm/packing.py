"""Best-fit packing of document pieces into training sequences, in bulk-synchronous steps.

Best-fit decreasing (Ding et al., "Fewer truncations improve language modeling", 2024) assigns each
piece, longest first, to the smallest gap it fits. Each step does this for all pieces at once:

1. Range-partition and sort the unassigned pieces with the gaps of open sequences, largest first.
2. In that order the free gaps form a stack, with the smallest gap that fits a piece on top. The
   stack height at each row is derived from per-partition counts, so a task reads only its partition.
3. Match each piece to the gap last pushed at its height. When pieces compete for a gap, the one
   ranked first gets it and the next gets the gap below.
4. Open new sequences for the longest unmatched pieces, and update all gaps.

The number of steps depends on the capacity and the length distribution, not on the piece count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from starmart.llm.columns import with_row_struct
from starmart.sources.scratch import materialize, temporary_tables

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33

# Once this many of the longest pieces fit in a sequence, their exact lengths matter little.
_FINE_PIECES_PER_SEQUENCE = 6

_RUN_KEY = ["range", "size", "is_piece"]


@dataclass(frozen=True)
class _SweepState:
    """The state carried into each run of equal rows in a range partition, plus overall totals."""

    carries: list[dict]
    lowest_taken: int
    unmatched: int
    unmatched_longest: int
    missing_room: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack `pieces` by `length`, returning all rows and columns plus sequence_id and offset.

    The pieces of a sequence are contiguous from offset 0 and total at most `capacity`. Ties between
    equally long pieces are broken arbitrarily, and duplicate rows are all packed. Rows whose length
    is null or outside 1 to `capacity` get nulls. Existing sequence_id and offset columns are
    replaced, and empty input gives an empty result.
    """
    with_ids = with_row_struct(
        pieces.drop("sequence_id", "offset"),
        monotonically_increasing_id().alias("piece_id"),
    )
    materialized = materialize(with_ids, "pieces")
    lengths = materialized.select(
        "piece_id", col("row.length").cast("bigint").alias("length")
    )
    with temporary_tables(pieces.sparkSession) as persist_result:
        valid_lengths = lengths.filter(col("length").between(1, capacity))
        assignments = persist_result(
            _assign_sequences(valid_lengths, capacity), "places"
        )
    return materialized.join(assignments, "piece_id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ids of packed `tokenize_into_pieces` output for each sequence_id.

    Also returns the piece offsets, which mark the document boundaries for attention masking.
    """
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(pieces.alias("pieces")).select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _assign_sequences(lengths: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece_id an offset and a sequence_id (the id of the sequence's first piece).

    Each step's table holds the unassigned and newly assigned pieces, with each open sequence's `gap`
    on one of its rows. Pieces over half the capacity cannot share a sequence, so each starts its own.
    """
    is_long = 2 * col("length") > capacity
    state = lengths.withColumns(
        {
            "sequence_id": when(is_long, col("piece_id")),
            "offset": when(is_long, 0).cast("bigint"),
            "gap": when(is_long, capacity - col("length")),
        }
    )
    steps = [state]
    while True:
        unassigned = state.filter("sequence_id IS NULL")
        min_length, max_length = unassigned.agg(
            F.min("length"), F.max("length")
        ).first()
        if max_length is None:
            break
        gaps = state.filter(col("gap") >= min_length).selectExpr(
            "sequence_id", "gap", "false"
        )
        entries = unassigned.selectExpr(
            "piece_id AS id", "length AS size", "true AS is_piece"
        )
        state = materialize(
            _match_pieces_to_gaps(entries.union(gaps), capacity, max_length), "step"
        )
        steps.append(state)
    return (
        reduce(DataFrame.unionByName, steps)
        .select("piece_id", "sequence_id", "offset")
        .dropna()
    )


def _match_pieces_to_gaps(
    entries: DataFrame, capacity: int, max_length: int
) -> DataFrame:
    """Match pieces to gaps. A gap that fits the longest piece n times gets n stack entries."""
    ordered = entries.orderBy(desc("size"), "is_piece", "id")
    ranked = materialize(
        ordered.withColumn("rank", monotonically_increasing_id()), "ranges"
    )
    ranked = ranked.withColumn("range", shiftright("rank", _ROW_BITS))
    # Safe to collect: there are at most two runs per size, plus one per range partition.
    runs = ranked.groupBy(_RUN_KEY).agg(
        F.min("rank").alias("first"), count("*").alias("rows")
    )
    sweep = _sweep_runs(
        sorted(runs.collect(), key=lambda run: run.first), capacity, max_length
    )

    run_states = entries.sparkSession.createDataFrame(
        pa.Table.from_pylist(sweep.carries)
    )
    height = col("height") + col("change") * (col("rank") - col("first"))
    bottom = greatest(height + 1, lit(sweep.lowest_taken))
    top = height + col("change")
    levels = when(col("is_piece"), array(height)).when(
        bottom <= top, sequence(bottom, top)
    )
    level_window = Window.partitionBy("level").orderBy("rank")
    matched = (
        ranked.join(broadcast(run_states), _RUN_KEY)
        .select("id", "size", "is_piece", "rank", explode(levels).alias("level"))
        .withColumn("taken", lag(struct("id", "size")).over(level_window))
        .filter("is_piece")
    )

    # Unmatched pieces are at levels 0, -1, -2 and so on, longest first.
    slots_per_sequence = capacity // max_length
    in_new_sequence = (
        -col("level")
        < _count_new_sequences(sweep, capacity, slots_per_sequence) * slots_per_sequence
    )
    new_target = when(in_new_sequence, expr(f"level div {slots_per_sequence} - 1"))
    assignments = matched.select(
        coalesce("taken.id", new_target, "id").alias("target"),
        coalesce("taken.size", when(in_new_sequence, capacity)).alias("room"),
        col("id").alias("piece_id"),
        col("size").alias("length"),
    )
    gaps = ranked.filter("NOT is_piece").selectExpr("id", "size", "NULL", "0")
    return _assign_offsets(assignments.union(gaps), capacity)


def _sweep_runs(runs: list[Row], capacity: int, max_length: int) -> _SweepState:
    """Scan the runs in order, tracking the stack height and the cumulative capacity deficit."""
    run_states, popped_levels = [], []
    height = unmatched = unmatched_longest = deficit = max_deficit = 0
    for run in runs:
        delta = -1 if run.is_piece else max(run.size // max_length, 1)
        run_states.append({**run.asDict(), "height": height, "change": delta})
        height += delta * run.rows
        deficit += run.size * run.rows * (1 if run.is_piece else -1)
        unmatched = max(unmatched, -height)
        max_deficit = max(max_deficit, deficit)
        if run.is_piece:
            popped_levels.append(height + 1)
            if capacity // run.size == capacity // max_length:
                unmatched_longest = unmatched
    return _SweepState(
        run_states, min(popped_levels), unmatched, unmatched_longest, max_deficit
    )


def _count_new_sequences(
    sweep: _SweepState, capacity: int, slots_per_sequence: int
) -> int:
    """Return a lower bound on the new sequences needed, so shorter pieces can fill the gaps later."""
    required = ceil(sweep.unmatched_longest / slots_per_sequence)
    if slots_per_sequence >= _FINE_PIECES_PER_SEQUENCE:
        required = max(required, ceil(sweep.missing_room / capacity))
    return min(required, ceil(sweep.unmatched / slots_per_sequence))


def _assign_offsets(assignments: DataFrame, capacity: int) -> DataFrame:
    """Compute the offset of each piece within its target sequence.

    New sequences have a negative `target`, and unassigned pieces have a null `room`.
    """
    target_window = Window.partitionBy("target").orderBy(desc("length"), "piece_id")
    remaining = col("room") - F.sum("length").over(target_window)
    sequence_id = when(col("target") < 0, first("piece_id").over(target_window))
    return assignments.select(
        "piece_id",
        "length",
        sequence_id.when(isnotnull("room"), col("target")).alias("sequence_id"),
        (capacity - remaining - col("length")).alias("offset"),
        when(lead("length").over(target_window).isNull(), remaining).alias("gap"),
    )
