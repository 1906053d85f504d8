"""Document-level quality rules, and filtering of hosts whose documents often fail them.

Each host's failure rate is shrunk towards the mean across hosts using a beta prior fitted to the
corpus, so a host is rejected for two thousand failures but not for two. Only counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    var_pop,
)

from starmart.llm.texts import ByteCounts, TokenizedTexts, apply_text_udf, struct_array
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 5, 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality rules.

    The first two are the base rules, which reject a document outright. Failing any of the four
    counts towards the host's failure rate.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_per_100_words: int = 3


def measure_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, host, the `METRICS` columns, base_failed and rule_failed for each input row.

    Words are split on ASCII whitespace and are case-sensitive. word_chars counts their code points,
    n_symbols the characters `#*$%&|<>`, n_dup_lines the non-blank lines that duplicate an earlier
    line, and n_repeat_words the words covered by 8-grams that occur more than once in the text.
    All metrics are 0 for a null or empty text, which fails as too short.
    """
    metrics_schema = ", ".join(f"{name} bigint" for name in METRICS)
    doc_metrics = docs.select(
        "doc_id",
        col(host).alias("host"),
        apply_text_udf(_compute_text_metrics, metrics_schema, "text").alias("measures"),
    ).select("doc_id", "host", "measures.*")
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeated_percent * word_count
    )
    rule_failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbols_per_100_words * word_count)
        | (
            100 * col("n_dup_lines")
            > rules.max_duplicate_lines_per_100_words * word_count
        )
    )
    return doc_metrics.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )


def host_failure_rates(doc_metrics: DataFrame) -> DataFrame:
    """Return documents, failures and host_failure_rate (the beta posterior mean) for each host."""
    host_counts = materialize(
        doc_metrics.filter(isnotnull("host"))
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("rule_failed").alias("failures")),
        "hosts",
    )
    prior_mean, prior_strength = _fit_beta_prior(host_counts)
    rate = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    return host_counts.withColumn("host_failure_rate", rate)


def apply_host_rules(
    docs: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    max_host_rate: float = 0.6,
) -> DataFrame:
    """Return the `measure_documents` columns plus host_failure_rate and kept for each input row.

    A document is kept if it passes the base rules and its host's smoothed failure rate is at most
    `max_host_rate`. If the host is null, only the base rules apply. Duplicate rows are all counted,
    null doc_ids pass through, other columns are ignored, and empty input gives an empty result.
    """
    doc_metrics = materialize(measure_documents(docs, host, rules), "measured")
    rates = host_failure_rates(doc_metrics).select("host", "host_failure_rate")
    host_passed = coalesce(col("host_failure_rate") <= max_host_rate, lit(True))
    return lookup_join(doc_metrics, rates, ["host"], "left").select(
        *doc_metrics.columns,
        "host_failure_rate",
        (~col("base_failed") & host_passed).alias("kept"),
    )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the method of moments.

    Hosts are weighted equally, so a very large host does not dominate its own prior. Only the
    between-host variance in excess of binomial noise is attributed to real differences.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = host_counts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if not variance or noise == 1:
        return mean or 0.0, _WEAKEST_PRIOR
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, max(1 / max(correlation, 1 / _STRONGEST_PRIOR) - 1, _WEAKEST_PRIOR)


def _compute_text_metrics(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts.of(texts)
    byte_counts = ByteCounts(texts)
    return struct_array(
        {
            "n_words": words.counts,
            "word_chars": byte_counts.visible_characters(),
            "n_symbols": byte_counts.of(_SYMBOLS),
            "n_dup_lines": np.fromiter(map(_count_duplicate_lines, texts), np.int64),
            "n_repeat_words": words.repeated(words.hashes(), _REPEAT_WINDOW),
        }
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
