"""Tests for lossless tokenization and packing, with sequence counts close to best-fit decreasing."""

from bisect import bisect_left, insort
from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import jobs
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.tokens import ID_TYPE, tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples


def expected_pieces(tokenizer_path, docs, capacity):
    """Yield the expected (doc_id, piece, start, length, ids) rows for each document."""
    encode = Tokenizer.from_file(str(tokenizer_path)).encode
    for doc_id, text in docs:
        token_ids = np.array(
            [*encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def sequential_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def assert_well_packed(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert len(sequence_lengths) <= 1.003 * sequential_best_fit(
        [row["length"] for row in rows], capacity
    )


def test_job_packs_every_token_exactly_once(result_of, corpus):
    packed = result_of(jobs.packed_sequences)
    docs = [(row["doc_id"], row["text"]) for row in read_rows(corpus, "documents")]
    pieces = expected_pieces(resolve_tokenizer_path(jobs.TOKENIZER), docs, 1024)
    assert to_multiset(packed.select(range(5))) == to_multiset(
        [(*row[:4], crc32(row[4])) for row in pieces]
    )
    assert_well_packed(packed.to_pylist(), 1024)


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    random = Random(0)
    fragments = [*"ab1'sé漢 \n\t.\x85\xa0\u2003\x1c\u0301🙂", "'ll", "<|endoftext|>"]
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 9000), " " * 50_000 + "x"]
    texts += [
        "".join(random.choices(fragments[:-1], k=30_000)),
        "".join(random.choices(fragments, k=99)),
    ]
    docs = [(None, "twice"), (None, "twice"), *enumerate(texts)]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_df(spark, docs)),
        resolve_tokenizer_path(name),
        500,
        2,
    )
    assert to_multiset(pieces_df) == to_multiset(
        list(expected_pieces(resolve_tokenizer_path(name), docs, 500))
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "lengths",
    [
        Random(0).choices(range(1, 101), k=3000),
        Random(1).choices(range(18, 45), k=3000),
        [60] * 100 + [40] + [1] * 9000,
    ],
    ids=["any", "thirds", "ties"],
)
def test_distributed_packing_is_as_efficient_as_sequential_best_fit(spark, lengths):
    packed = pack_pieces(
        make_df(spark, [(length,) for length in lengths], "length int"), 100
    ).toArrow()
    assert sorted(packed["length"].to_pylist()) == sorted(lengths)
    assert_well_packed(packed.to_pylist(), 100)


def test_last_pieces_fill_remaining_capacity_when_most_sequences_are_full(spark):
    lengths = [100] * 5000 + [40] * 2 + [5] * 4
    packed = pack_pieces(
        make_df(spark, [(length,) for length in lengths], "length int"), 100
    ).toArrow()
    assert_well_packed(packed.to_pylist(), 100)
    assert (
        len(packed["sequence_id"].unique()) == sequential_best_fit(lengths, 100) == 5001
    )


def test_rows_with_invalid_length_get_null_offset(spark):
    pieces_df = make_df(
        spark, [(None, 1), (0, 1), (11, 1), (10, 1)], "length int, sequence_id int"
    )
    pieces_df = with_conflicting_columns(pieces_df)
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [
        *pieces_df.drop("sequence_id").columns,
        "sequence_id",
        "offset",
    ]
    assert dict(collect_tuples(packed_df.select("length", "offset"))) == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = make_df(
        spark, [(doc_id, generate_text(doc_id, 4 + doc_id)) for doc_id in range(20)]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, resolve_tokenizer_path(jobs.TOKENIZER), 32, 2), 32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
