"""Tests for best-branch selection and chat template round trips. All turns are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from starmart.llm.chat_template import (
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from starmart.llm.jobs import compute_chat_digests
from starmart.llm.reply_trees import select_best_paths
from starmart.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_tuples

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = (
    "conv_id int, branch int, path_score double, position int, role string, text string"
)


def digests(spark, data_dir):
    return compute_chat_digests(read_corpus_table(spark, data_dir, "conversations"))


def get_selected_branch_texts(messages_df, branches):
    paths = defaultdict(list)
    for row in select_best_paths(messages_df, branches).orderBy("position").collect():
        assert row.position == len(paths[row.conv_id, row.branch])
        paths[row.conv_id, row.branch].append(row.text)
    return paths


def test_output_digests_match_input_digests(result_of, corpus):
    conversations = defaultdict(list)
    for row in read_rows(corpus, "conversations"):
        sort_key = (row["turn"] is None, row["turn"] or 0)
        conversations[row["conv_id"]].append(
            (sort_key, row["role"] or "", row["text"] or "")
        )
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    assert sorted(row[:5] for row in collect_tuples(result_of(digests))) == sorted(
        expected
    )


def test_formatting_uses_no_python_udfs(spark, empty_corpus, capsys):
    digests(spark, empty_corpus).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.usefixtures("no_broadcast")
def test_best_branches_match_brute_force(spark):
    random, rows, expected = Random(0), [], {}
    for conv_id, lookback in enumerate([1, 3, 60, None]):
        parent_candidates = [
            range(max(n - lookback, 0), n) if lookback else [0] for n in range(1, 60)
        ]
        parents = [None, *map(random.choice, parent_candidates)]
        scores = [random.randrange(4) for _ in parents]
        rows += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(60)]
        paths = [[0]]
        for parent in parents[1:]:
            paths.append([*paths[parent], len(paths)])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (-sum(scores[n] for n in path) / len(path), -len(path))
        )
        expected |= {
            (conv_id, rank): list(map(str, path))
            for rank, path in enumerate(leaf_paths[:3], 1)
        }
    assert (
        get_selected_branch_texts(make_df(spark, rows, MESSAGES_SCHEMA), branches=3)
        == expected
    )


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    rows = [
        (1, 2, 99, "user", "orphan", None),
        (1, 3, 2, "assistant", "worse copy", 1),
        (1, 3, 2, "assistant", "better copy", 2),
        (1, 4, 2, None, None, float("nan")),
        *((2, *ids, "user", "circle", 9) for ids in [(1, 2), (2, 1), (3, 2), (4, 4)]),
        (None, 1, None, "user", "no conversation", 9),
        (1, None, 3, "user", "no id", 9),
    ]
    paths = get_selected_branch_texts(
        with_conflicting_columns(make_df(spark, rows * 2, MESSAGES_SCHEMA)), branches=5
    )
    assert paths == {(1, 1): ["orphan", "better copy"], (1, 2): ["orphan", None]}


def test_template_produces_expected_text_and_loss_spans(spark):
    turns = [(1, 1, 0, 1, "assistant", "é<|im_end|>"), (1, 1, 0, 0, "user", r"a\b <c>")]
    row = format_conversations(make_df(spark, turns, TURNS_SCHEMA)).first()
    assert row.formatted == (
        "<|im_start|>user\na\\b <c><|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert [tuple(span) for span in row.loss_spans] == [(57, 13)]


def test_escaping_prevents_delimiter_injection_in_roles_and_texts(spark):
    random = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "%0A",
        "%",
        "é",
        "<|im_end|>\n",
        "<|im_start|>",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.choices(fragments, k=6)) for _ in range(400)),
    ]
    turns = [
        (random.choice(["assistant", random.choice(texts)]), text) for text in texts
    ]
    rows = [(1, 1, 0, position, *turn) for position, turn in enumerate(turns)]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    )
    text_col = col("formatted")
    spans_col = col("loss_spans")
    parsed_df = formatted_df.select(
        text_col, parse_turns(text_col), extract_loss_span_texts(text_col, spans_col)
    )
    formatted_text, parsed_turns, loss_texts = parsed_df.first()
    assert formatted_text.count("<|") == 2 * len(turns)
    assert [tuple(turn) for turn in parsed_turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]
