"""Filter URLs with allow and block rules, falling back to the host link graph if no rule matches.

Trust propagates along links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, "Combating
web spam with TrustRank", 2004). Distrust propagates along reversed links from blocked hosts,
because a host controls its outbound links but not its inbound links (Krishnan and Raj, "Web spam
detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    when,
)

from starmart.llm.columns import ascii_lower
from starmart.llm.urls import url_host, url_path
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize, temporary_tables

ALLOW, BLOCK = "allow", "block"

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    min_distrust: float = 0.01,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Classify each row of `pages` (page_id, url, html) as allowed or blocked.

    The output columns are page_id, host, path, rule, verdict, trust and distrust.

    The longest matching rule applies, and block rules take precedence on ties. Unmatched pages
    inherit their host's verdict. A host is a trusted or blocked seed if the rules allow or block
    more than half of its pages, and a blocked seed if a word in its name is in `blocked_words`.
    Seeds keep their verdict. Any other host is blocked if its distrust exceeds its trust and its
    suspicion is at least `min_distrust`, so unknown hosts are allowed. Suspicion is a variant of
    distrust that is not diluted by link farm size; see `propagate_trust`.

    URLs without a host are allowed and excluded from the graph. Null html yields no links. Rows
    are not deduplicated, other columns are ignored, and empty input yields an empty result.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    with_rules = parsed.select("*", inline(array(_match_rule(rules))))
    with temporary_tables(pages.sparkSession) as persist:
        seeds = materialize(_select_seed_hosts(with_rules, blocked_words), "seeds")
        ranks = propagate_trust(extract_host_links(pages), seeds, damping, tolerance)
        is_distrusted = (col("suspicion") >= min_distrust) & (
            col("distrust") > col("trust")
        )
        verdict = coalesce("seed", when(is_distrusted, BLOCK)).alias("host_verdict")
        hosts = persist(ranks.select("host", "trust", "distrust", verdict), "hosts")
    return lookup_join(with_rules, hosts, ["host"], "left").select(
        *parsed.columns,
        "rule",
        coalesce("verdict", "host_verdict", lit(ALLOW)).alias("verdict"),
        *(coalesce(score, lit(0.0)).alias(score) for score in ("trust", "distrust")),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (source, target) edges of the host link graph, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    return (
        pages.select(url_host("url").alias("source"), explode(targets).alias("target"))
        .withColumn("target", ascii_lower(col("target")))
        .filter("source != '' AND source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run personalised PageRank from `seeds` (host, seed).

    The result has one row per host reached: host, seed, trust, distrust and suspicion.

    Each seed starts with unit mass, so scores do not shrink as the graph grows. In each iteration,
    a host retains 1 - `damping` of its incoming mass and distributes the rest, which is dropped at
    dangling nodes. Both signals propagate in a single join. Iteration stops when the frontier is
    empty or the residual fraction of mass is guaranteed to be at most `tolerance`.

    Distrust is split among all hosts that link to the same target, which dilutes it across a large
    link farm. To compensate, suspicion is the maximum of two scores propagated alongside it.
    `weighted` is distrust with each seed's initial mass set to its in-degree. `exposure` is
    normalised by out-degree instead of in-degree, so it also detects farms that link through
    intermediate hosts.
    """
    forward = struct(lit(ALLOW).alias("signal"), *_edge_columns("source", "target"))
    backward = struct(lit(BLOCK).alias("signal"), *_edge_columns("target", "source"))
    keys = ["signal", "host"]
    edges = materialize(links.select(inline(array(forward, backward))), "hops")
    degrees = materialize(
        edges.groupBy(keys).agg(count("*").alias("degree")), "degrees"
    )
    out_degrees = degrees.filter(col("signal") == ALLOW).selectExpr(
        "host", "degree AS outlinks"
    )

    mass_cols = ["mass", "weighted", "exposure"]
    initial_mass = (lit(1.0).alias(name) for name in mass_cols)
    frontiers = [
        seeds.select(col("seed").alias("signal"), "host", *initial_mass, "seed")
    ]
    for iteration in range(ceil(log(tolerance) / log(damping))):
        contribs = (
            (damping * col("mass") / col("degree")).alias("mass"),
            (damping * col("weighted") / (col("degree") if iteration else 1)).alias(
                "weighted"
            ),
            (damping * col("exposure")).alias("exposure"),
        )
        next_frontier = (
            lookup_join(
                edges, frontiers[-1].join(degrees, keys).select(*keys, *contribs), keys
            )
            .groupBy("signal", col("next").alias("host"))
            .agg(*(F.sum(name).alias(name) for name in mass_cols))
            .join(out_degrees, "host", "left")
            .withColumn("exposure", col("exposure") / col("outlinks"))
            .select(*keys, *mass_cols, lit(None).cast("string").alias("seed"))
        )
        frontiers.append(materialize(next_frontier, "wave"))
        if frontiers[-1].isEmpty():
            break

    def score(signal: str, mass_col: str = "mass") -> Column:
        received = when(col("signal") == signal, col(mass_col)).otherwise(0.0)
        return (1 - damping) * F.sum(received)

    suspicion = greatest(score(BLOCK, "weighted"), score(BLOCK, "exposure")).alias(
        "suspicion"
    )
    scores = score(ALLOW).alias("trust"), score(BLOCK).alias("distrust"), suspicion
    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("host")
        .agg(F.max("seed").alias("seed"), *scores)
    )


def _edge_columns(src_col: str, dst_col: str) -> list[Column]:
    return [col(src_col).alias("host"), col(dst_col).alias("next")]


def _match_rule(rules: Sequence[Rule]) -> Column:
    def build_result(name: str | None, verdict: str | None) -> Column:
        fields = struct(lit(name), lit(verdict))
        return fields.cast("struct<rule: string, verdict: string>")

    def matches(rule: Rule) -> Column:
        host = concat(lit("."), "host")
        path = col("path")
        return host.endswith(f".{rule.host}") & path.startswith(rule.path)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    cases = (
        when(matches(rule), build_result(rule.name, rule.verdict))
        for rule in sorted_rules
    )
    return coalesce(*cases, build_result(None, None))


def _select_seed_hosts(
    page_verdicts: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_blocked_word = exists(
        split("host", "[^a-z]"), lambda w: w.isin(list(blocked_words))
    )
    seed = when(has_blocked_word | is_majority(BLOCK), BLOCK).when(
        is_majority(ALLOW), ALLOW
    )
    return (
        page_verdicts.filter("host != ''")
        .groupBy("host")
        .agg(seed.alias("seed"))
        .dropna()
    )
