r"""A chat template that prevents delimiter injection, using only Spark built-in functions.

A turn consists of `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Within a
role or text, `<|` is escaped as `<\|`, `<\|` as `<\\|` and so on. Escaping is fully reversible and
leaves other text unchanged. Newlines and percent signs in a role are also percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    instr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from starmart.llm.columns import bind_once, null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Apply the chat template to each path from `reply_trees.select_best_paths`.

    The output columns are conv_id, branch, path_score, formatted and loss_spans. The loss mask has
    one (start, length) span per `trained_role` turn, measured in zero-based UTF-8 byte offsets into
    `formatted`. Spans cover only the turn's text, not its delimiters. Null roles and texts are
    treated as empty. Each conversation is collected into one row, so it must fit in task memory.
    """
    path_key = ["conv_id", "branch"]
    header = concat(lit(TURN_START), _escape_role(null_to_empty("role")), lit("\n"))
    parts_df = turns_df.select(
        *path_key,
        "path_score",
        "position",
        (col("role") == trained_role).alias("is_trained"),
        header.alias("head"),
        escape(null_to_empty("text")).alias("body"),
    )
    turn = concat("head", "body", lit(TURN_END))
    end_offset = F.sum(octet_length(turn)).over(
        Window.partitionBy(path_key).orderBy("position")
    )
    length = octet_length("body").cast("bigint")
    span = struct(
        (end_offset - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    spans_df = parts_df.withColumns(
        {"turn": turn, "span": when(col("is_trained"), span)}
    )
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return spans_df.groupBy(path_key).agg(
        F.max("path_score").alias("path_score"),
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = instr(turn, "\n")
        role = substring(turn, len(TURN_START) + 1, newline_pos - len(TURN_START) - 1)
        text = substr(turn, newline_pos + 1)
        return struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    turns = array_remove(split(formatted, rf"\Q{TURN_END}\E"), "")
    return transform(turns, parse_turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each span of the loss mask."""

    def extract(data: Column, span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = span["length"].cast("int")
        return unescape(substring(data, start, length).cast("string"))

    return bind_once(
        formatted.cast("binary"),
        lambda data: transform(loss_spans, lambda s: extract(data, s)),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _escape_role(role: Column) -> Column:
    encoded = replace(replace(role, lit("%"), lit("%25")), lit("\n"), lit("%0A"))
    return escape(encoded)


def _unescape_role(role: Column) -> Column:
    decoded = replace(unescape(role), lit("%0A"), lit("\n"))
    return replace(decoded, lit("%25"), lit("%"))
