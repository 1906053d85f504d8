"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    substring,
)
from tiktoken import Encoding
from tokenizers import Tokenizer

from starmart.llm.texts import WHITE_SPACE, marks, apply_text_udf

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenizer regex, applied before BPE merges. It always splits before a space
# not followed by whitespace. In UTF-8, all whitespace starts with one of the lead bytes below.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITE_SPACE_LEAD_BYTES = WHITE_SPACE + b"\xc2\xe1\xe2\xe3"

_CHUNK_BYTES = 1 << 23
_WORDS_PER_CALL = 1 << 14
_MAX_FAST_WORD_BYTES = 4096
_SEPARATOR, _SEPARATOR_ID = "\0", 2**31


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the tokenizer's path under `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Path, seq_len: int, eos_id: int
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into one row per piece: doc_id, piece, start, length, ids.

    Each full text is encoded with the `tokenizer` file, without adding special tokens, and `eos_id`
    is appended. A null or empty text yields only `eos_id`. Only documents longer than `seq_len` are
    split: the first piece may be shorter and the rest are full length. `ids` is packed as
    little-endian uint32, and `start` is the piece's token offset in the document. Duplicate rows
    are tokenized independently, null doc_ids are preserved, and other columns are ignored.
    """
    encode = _build_encoder(
        docs.sparkSession, Path(tokenizer).read_text(encoding="utf-8")
    )
    eos = lit(np.array([eos_id], ID_TYPE).tobytes())
    ids = concat(
        apply_text_udf(encode, "binary", "text", chunk_bytes=_CHUNK_BYTES), eos
    )

    id_bytes = ID_TYPE.itemsize
    n_tokens = (octet_length("ids") / id_bytes).cast("int")
    ends = sequence((n_tokens - 1) % seq_len + 1, n_tokens, lit(seq_len))
    length = least("end", lit(seq_len))
    start = col("end") - length
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select("*", posexplode(ends).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.cast("bigint").alias("start"),
            length.cast("bigint").alias("length"),
            substring("ids", start * id_bytes + 1, length * id_bytes).alias("ids"),
        )
    )


def _build_encoder(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[list[bytes]], pa.Array]:
    """Build an encoder for UTF-8 texts, broadcasting the tokenizers so each worker loads them once.

    A plain byte-level tokenizer encodes words independently, so each distinct word in a batch is
    encoded once with tiktoken, which produces the same ids much faster. Oversized words, words
    containing reserved tokens, and all other tokenizer types fall back to the Hugging Face
    tokenizer defined by `tokenizer_json`.
    """
    config = json.loads(tokenizer_json)
    hf_bc = spark.sparkContext.broadcast(Tokenizer.from_str(tokenizer_json))

    def encode_with_hf(texts: list[bytes]) -> pa.Array:
        encodings = (
            hf_bc.value.encode(t.decode(), add_special_tokens=False) for t in texts
        )
        return pa.array(
            [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings], pa.binary()
        )

    if not _is_plain_byte_level(config):
        return encode_with_hf
    ranks = _build_merge_ranks(config["model"]["vocab"])
    special = {_SEPARATOR: _SEPARATOR_ID}
    tiktoken_bc = spark.sparkContext.broadcast(
        Encoding(
            "byte_level",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
    )
    reserved_tokens = [
        _SEPARATOR,
        *(token["content"] for token in config["added_tokens"]),
    ]

    def encode_words(words: pa.Array) -> pa.Array:
        needs_hf = pc.greater(pc.binary_length(words), _MAX_FAST_WORD_BYTES)
        for token in reserved_tokens:
            needs_hf = pc.or_(needs_hf, pc.match_substring(words, token))
        joined = _SEPARATOR.encode().join(
            [*pc.if_else(needs_hf, b"", words).to_numpy(False), b""]
        )
        ids = tiktoken_bc.value.encode_to_numpy(joined.decode(), allowed_special="all")
        ends = np.flatnonzero(ids == _SEPARATOR_ID) - np.arange(len(words))
        fast_ids = _binary_array_from_offsets(
            ids[ids != _SEPARATOR_ID].tobytes(), np.append(0, ends) * ID_TYPE.itemsize
        )
        fallback_ids = encode_with_hf(words.filter(needs_hf).to_pylist())
        return pc.replace_with_mask(fast_ids, needs_hf, fallback_ids)

    return lambda texts: _encode_by_word(texts, encode_words)


def _encode_by_word(
    texts: list[bytes], encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode distinct words in batches to limit memory use, then concatenate the ids per text."""
    words, text_offsets = _split_words(texts)
    starts = range(0, len(words.dictionary) + 1, _WORDS_PER_CALL)
    ids = pa.concat_arrays(
        [encode(words.dictionary.slice(i, _WORDS_PER_CALL)) for i in starts]
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(text_offsets, ids.take(words.indices)), b""
    )


def _split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before spaces and return dictionary-encoded words with per-text list offsets."""
    data = b"".join(texts)
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        marks(data, b" ")[:-1] & ~marks(data, _WHITE_SPACE_LEAD_BYTES)[1:]
    )
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return _binary_array_from_offsets(
        data, offsets
    ).dictionary_encode(), np.searchsorted(offsets, text_bounds)


def _binary_array_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer only splits on _PRETOKENIZER_PATTERN and merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        *(config[name] for name in ("normalizer", "truncation", "padding")),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        ),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def _build_merge_ranks(vocab: dict[str, int]) -> dict[bytes, int]:
    """Map raw token bytes to ranks. `vocab` encodes unprintable bytes as code points from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = {256 + i: byte for i, byte in enumerate(unprintable)}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab.items()
    }
