"""Test URL rules and the link graph fallback used when no rule matches. Hosts are synthetic."""

from random import Random

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.tables import SCHEMAS
from starmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    extract_host_links,
    propagate_trust,
)
from tests.llm.support import make_df, read_rows, with_conflicting_columns
from tests.support import to_multiset, collect_tuples

URL_CASES = {
    None: ("", "", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "http://WWW.Example.ORG/es/x?q#f": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", BLOCK),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
    "http://a.org?next=http://b.com/de/": ("a.org", "", None, ALLOW),
    "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", BLOCK),
    "http://b.com:80/de/": ("b.com:80", "/de/", None, ALLOW),
    "http://big-casino.com/fr/": ("big-casino.com", "/fr/", "com/fr/", ALLOW),
    "http://big-casino.com/en/": ("big-casino.com", "/en/", None, BLOCK),
    "http://roads.com/": ("roads.com", "/", None, ALLOW),
}


def create_pages_df(spark, rows):
    return make_df(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMAS["pages"]
    )


def get_blocked_hosts(spark, links):
    rows = [
        (
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for host, targets in links.items()
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), [Rule(ALLOW, "org"), Rule(BLOCK, "biz")]
    )
    return {row.host for row in verdicts_df.collect() if row.verdict == BLOCK}


def test_job_returns_verdict_for_every_page(result_of, corpus):
    rows = result_of(jobs.url_verdicts).to_pylist()
    pages = read_rows(corpus, "pages")
    assert sorted(row["page_id"] for row in rows) == [page["page_id"] for page in pages]
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in jobs.URL_RULES} | {
        None: {ALLOW, BLOCK}
    }
    assert all(row["verdict"] in verdicts_by_rule[row["rule"]] for row in rows)


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [(url, None) for url in [*URL_CASES, *URL_CASES]])
    )
    verdicts_df = filter_urls(pages_df, jobs.URL_RULES, jobs.BLOCKED_HOST_WORDS)
    assert [row[1:5] for row in sorted(collect_tuples(verdicts_df))] == list(
        URL_CASES.values()
    ) * 2


def test_host_links_exclude_duplicates_and_self_links(spark):
    html = """<a href="/own"><A class=x HREF='HTTP://B.net/1'><a href=//b.net?2>
        <a href="https://a.net/"><a data-href="//c.net"><link href="//d.net">"""
    pages_df = create_pages_df(spark, [("http://a.net/", html), (None, html)])
    assert to_multiset(extract_host_links(pages_df)) == {("a.net", "b.net"): 1}


def test_blocks_hosts_linking_to_spam_unless_trust_exceeds_distrust(spark):
    links = {
        "good.org": ["cited.net"],
        "cited.net": ["spam.biz"],
        "farm.net": ["spam.biz"],
        "feeder.net": ["farm.net"],
        "spam.biz": ["victim.net"],
        "victim.net": [],
        "alone.net": [],
    }
    assert get_blocked_hosts(spark, links) == {"spam.biz", "farm.net", "feeder.net"}


@pytest.mark.parametrize(
    "targets",
    [["spam.biz"], ["spam.biz", *(f"decoy{i}.net" for i in range(20))], ["front.net"]],
    ids=["direct", "among decoys", "behind a go-between"],
)
def test_blocks_large_link_farm(spark, targets):
    farm_links = {f"farm{i}.net": targets for i in range(1000)}
    farm_links |= {"front.net": ["spam.biz"], "spam.biz": []}
    legitimate_links = {f"reader{i}.net": ["portal.net"] for i in range(50)}
    legitimate_links["portal.net"] = ["spam.biz", *(f"shop{i}.net" for i in range(50))]
    legitimate_links["good.org"] = ["portal.net"]
    assert get_blocked_hosts(spark, farm_links | legitimate_links) == set(farm_links)


@pytest.mark.usefixtures("no_broadcast")
def test_scores_match_closed_form_pagerank(spark):
    rng, num_hosts, damping = Random(0), 40, 0.3
    edges = {
        (rng.randrange(num_hosts), max(rng.randrange(-num_hosts, num_hosts), 1))
        for _ in range(150)
    }
    links_df = make_df(
        spark, [tuple(map(str, edge)) for edge in edges], "source string, target string"
    )
    seeds_df = make_df(spark, [("0", ALLOW), ("1", BLOCK)], "host string, seed string")
    rows_by_host = {
        int(row.host): row
        for row in propagate_trust(links_df, seeds_df, damping, 0.01).collect()
    }

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for seed, (score_column, matrix) in enumerate(
        {"trust": adjacency, "distrust": adjacency.T}.items()
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = (1 - damping) * np.linalg.inv(
            np.eye(num_hosts) - damping * transition_matrix
        )[seed]
        scores = [
            rows_by_host[host][score_column] if host in rows_by_host else 0
            for host in range(num_hosts)
        ]
        assert np.abs(expected - scores).sum() < 0.01
