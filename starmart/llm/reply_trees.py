"""Select conversations from reply trees using only built-in Spark functions.

Paths are built by self-joins that double their length each time (pointer jumping), so a thread of n
replies takes log n joins. Paths hold only ids and scores; texts are joined to the selected ones last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    nanvl,
    when,
)

from starmart.llm.columns import null_to_empty
from starmart.operators.versions import get_latest_per_key
from starmart.sources.scratch import materialize, temporary_tables

_MESSAGE_KEY = ["conv_id", "message_id"]
_ANCESTOR_KEY = ["conv_id", "ancestor"]


def thread_turns(turns: DataFrame) -> DataFrame:
    """Convert numbered turns (conv_id, turn, role, text) to messages, each replying to the previous.

    Every row becomes a message, including duplicates. Rows with equal turn numbers are ordered by
    role and text, and null turn numbers sort last. A null role or text becomes an empty string.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    filled_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", "turn", *filled_cols).select(
        "conv_id",
        row_number.alias("message_id"),
        when(row_number > 1, row_number - 1).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return the turns of the top `max_branches` root-to-leaf paths in each conversation.

    `messages` has conv_id, message_id, parent_id, role, text and score. The result has conv_id,
    branch (1-based), path_score, position (0-based), role and text. Paths are ranked by mean score
    descending, then length descending, then leaf id.

    A message whose parent is null or missing is a root. Null and NaN scores count as 0. Rows with
    the same ids are deduplicated, keeping the highest score. Messages missing either id, and those
    in or below a cycle, are excluded. Other columns are ignored, and empty input gives an empty result.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    value_cols = ["score", "parent_id", "role", "text"]
    valid_messages = (
        messages.select(*_MESSAGE_KEY, *value_cols)
        .dropna(subset=_MESSAGE_KEY)
        .withColumn("score", score)
    )
    nodes = materialize(
        get_latest_per_key(valid_messages, _MESSAGE_KEY, value_cols), "messages"
    )
    with temporary_tables(messages.sparkSession) as persist_result:
        paths, jump_tables = _compute_paths_to_root(nodes)
        path_nodes = persist_result(
            _expand_ancestors(
                _select_best_leaves(paths, nodes, max_branches), jump_tables
            ),
            "members",
        )
    return path_nodes.join(nodes, _MESSAGE_KEY).select(
        "conv_id", "branch", "path_score", "position", "role", "text"
    )


def _compute_paths_to_root(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute each message's path length and total score, and its ancestors 1, 2, 4... levels up.

    A path is pending while its `ancestor` is non-null, and each join extends it by that ancestor's
    own path. If an iteration completes no paths, the remaining ones contain cycles. The join is
    materialized directly, which lets Spark split the skewed partition of a message with many replies.
    """
    paths = nodes.selectExpr(
        *_MESSAGE_KEY, "parent_id AS ancestor", "1L AS length", "score AS total"
    )
    complete = paths.filter("ancestor IS NULL")
    pending = paths.filter("ancestor IS NOT NULL")
    jump_tables, prev_pending_count = [], None
    while (pending_count := pending.count()) not in (0, prev_pending_count):
        jump_tables.append(pending.select(*_MESSAGE_KEY, "ancestor"))
        ancestor_paths = complete.union(pending).toDF(
            *_ANCESTOR_KEY, "beyond", "more_length", "more_total"
        )
        extended = pending.join(ancestor_paths, _ANCESTOR_KEY, "left").selectExpr(
            *_MESSAGE_KEY,
            "beyond AS ancestor",
            "length + coalesce(more_length, 0) AS length",
            "total + coalesce(more_total, 0) AS total",
        )
        paths = materialize(extended, "paths")
        complete = complete.union(paths.filter("ancestor IS NULL"))
        pending = paths.filter("ancestor IS NOT NULL")
        prev_pending_count = pending_count
    return complete, jump_tables


def _select_best_leaves(
    paths: DataFrame, nodes: DataFrame, max_branches: int
) -> DataFrame:
    """Return the top `max_branches` leaves of each conversation.

    Spark applies the per-conversation limit before the shuffle, so a huge tree does not cause skew.
    """
    path_ends = paths.selectExpr(
        *_MESSAGE_KEY, "total / length AS path_score", "length - 1 AS position"
    )
    parent_refs = nodes.selectExpr("conv_id", "parent_id", "NULL", "NULL")
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("path_score"), desc("position"), "message_id"
    )
    return (
        path_ends.union(parent_refs)
        .groupBy(_MESSAGE_KEY)
        .agg(
            count("*").alias("rows"),
            *(F.max(name).alias(name) for name in path_ends.columns[2:]),
        )
        .filter("rows = 1 AND position IS NOT NULL")
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(col("branch") <= max_branches)
    )


def _expand_ancestors(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths. Each jump, longest first, doubles the messages found so far."""
    path_nodes = leaves
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = expr("struct(message_id, position)")
        ancestor = expr(
            f"struct(ancestor AS message_id, position - {2**level} AS position)"
        )
        path_nodes = (
            path_nodes.join(jump_table, _MESSAGE_KEY, "left")
            .select("conv_id", "branch", "path_score", inline(array(current, ancestor)))
            .filter("position >= 0")
        )
    return path_nodes
