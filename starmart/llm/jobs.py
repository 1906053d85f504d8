"""Jobs that run each corpus operator on a data directory with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, sha2, size

from starmart.llm.bottom_k import SimilarityConfig
from starmart.llm.chat_template import (
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from starmart.llm.decontamination import Decontaminator
from starmart.llm.html_extraction import extract_main_text
from starmart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.quality_classifier import fit_quality
from starmart.llm.quality_rules import METRICS, apply_host_rules
from starmart.llm.reply_trees import select_best_paths, thread_turns
from starmart.llm.tables import read_corpus_table
from starmart.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from starmart.llm.toxicity import ToxicityModel, fit_toxicity
from starmart.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Hostname keywords that indicate gambling, adult, pharmacy and advertising sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark and which items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = Decontaminator(benchmark).report(_read_documents(spark, data_dir))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and flag one per group to keep."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to training sequences using best-fit bin packing."""
    return build_packing_plan(_read_documents(spark, data_dir))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return each sequence with its token ids and piece offsets."""
    return assemble_sequences(
        pack_pieces(_pieces(_read_documents(spark, data_dir)), SEQUENCE_LENGTH)
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return it with its loss spans."""
    return _format_turns(read_corpus_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out set."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled URL by rule, falling back to the host link graph."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a hash of each remaining text."""
    docs = _read_documents(spark, data_dir)
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("kept_text")).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on heuristic labels from the same corpus."""
    docs = _read_documents(spark, data_dir)
    scored = docs.select("doc_id", fit_quality(docs).score("text").alias("score"))
    return scored.withColumn("kept", col("score") >= 0.5)


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as kept if they pass the base rules, unless their source mostly fails the rules."""
    rule_results = apply_host_rules(_read_documents(spark, data_dir), host="source")
    return rule_results.select(
        "doc_id", *METRICS, "base_failed", "kept", "rule_failed", "host_failure_rate"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, holding out 20% for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(_read_documents(spark, data_dir), train_labels)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign pieces to sequences, replacing token ids with a checksum to avoid shuffling tokens."""
    pieces = _pieces(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse numbered turns, returning round-trip counts and hashes per conversation."""
    formatted = col("formatted")
    parsed = _format_turns(turns).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        array_join(extract_loss_span_texts(formatted, col("loss_spans")), "").alias(
            "loss_text"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    transcript = expr(
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _sha256(transcript).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        _sha256(col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )


def _format_turns(turns: DataFrame) -> DataFrame:
    return format_conversations(select_best_paths(thread_turns(turns)))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
