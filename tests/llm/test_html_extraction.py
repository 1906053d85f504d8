"""Tests for extracting complete article text without boilerplate. Pages built here are synthetic."""

import re
from html import unescape

import pytest

from starmart.llm import jobs
from starmart.llm.html_extraction import extract_main_text, detect_site_templates
from starmart.llm.html_outline import Outline
from starmart.llm.tables import SCHEMAS
from tests.llm.support import (
    make_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_tuples

SINGLE_PAGE_CASES = {
    None: "",
    "plain  text": "plain text",
    "<p>a<b>b</b>c<br>d\n e&amp;f&nbsp;&#x1F642; 1 < 2": "abc d e&f 🙂 1 < 2",
    "<title>t</title><script>x='</p><p>no'</script><!-- <p>no --><STYLE>p{}</STYLE>yes": "yes",
    '<p title="a>b" data-class=ad>cut<a href="': "cut",
    "<nav><a>Home</a>": "",
    "<article><header><h1>Title</h1>By me</header><p>Body<footer>Tags</footer>": "Title Body",
    "<header><h1>Site</h1></header><main>Body<form>Search</form><aside>More</aside>": "Body",
    "<article>A <span class='x ad'><span>buy</span> now</span> B<p hidden>no</article>": "A B",
    "<article>Body</article><div id=comments><article>First!</article></div>": "Body",
    "<form><div class=has-sidebar><h1>Title</h1><p>Body</div><div class=sidebar>x": "Title Body",
    "<div><h1>Title</h1><p>A long body</p></div><div>Reply</div><a>Next</a>": "Title A long body",
    "<main><div class=ad>Buy</div><div class=post-header><h2>Title</h2>By me</div>B": "Title B",
    "<div class=x3ad7f><p>One<p><a>Link</a><div><a>Buy</a></div><p>Two<p><a>Top": "One Link Two",
    "<table><tr><td class=menu>Home<td>Body<tr><td>More</table>": "Body More",
    "<div>" * 20_000 + "deep " * 100_000: " ".join(["deep"] * 100_000),
}


def make_pages_df(spark, rows):
    return make_df(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMAS["pages"]
    )


def collect_extracted_texts(pages_df, templates=None):
    return [
        text
        for _, _, text in sorted(collect_tuples(extract_main_text(pages_df, templates)))
    ]


def make_non_semantic_page(body):
    return f"<div><div>Welcome <i>back</i></div><p>{body}</p><ul><li>Terms<li>Privacy</ul></div>"


def section_page(section, body):
    html = f"<div><div>Section {section}</div><p>{body}</p><ul><li>Desk {section}</ul></div>"
    return "http://big.example/", html


def test_job_extracts_article_text(result_of, corpus):
    def extract_article_text(html):
        inner_html = html.split("<article>")[-1].split("</article>")[0]
        return " ".join(
            unescape(re.sub("<[^>]*>?", " ", re.sub("</?b>", "", inner_html))).split()
        )

    rows_by_page_id = {
        row["page_id"]: row for row in result_of(jobs.page_texts).to_pylist()
    }
    for page in read_rows(corpus, "pages"):
        html, row = page["html"] or "", rows_by_page_id.pop(page["page_id"])
        expected = (
            extract_article_text(html)
            if "<article>" in html or "<html" not in html
            else ""
        )
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected,
            len(expected),
        )
    assert not rows_by_page_id


def test_extracts_single_page_article_from_markup_only(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(None, html) for html in SINGLE_PAGE_CASES])
    )
    assert collect_extracted_texts(pages_df) == list(SINGLE_PAGE_CASES.values())


@pytest.mark.usefixtures("no_broadcast")
def test_removes_non_semantic_subtrees_only_on_host_where_they_repeat(spark):
    bodies = [generate_text(seed) for seed in range(300)]
    rows = [("http://Big.example/x", make_non_semantic_page(body)) for body in bodies]
    rows += [("http://small.example/", make_non_semantic_page("Alone"))]
    pages_df = make_pages_df(spark, rows)
    templates = detect_site_templates(pages_df)
    assert collect_extracted_texts(pages_df, templates) == [
        *bodies,
        "Welcome back Alone Terms Privacy",
    ]
    new_pages_df = make_pages_df(
        spark, [("https://big.example", make_non_semantic_page("New"))]
    )
    assert collect_extracted_texts(new_pages_df.union(new_pages_df), templates) == [
        "New",
        "New",
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_removes_each_non_semantic_template_from_large_host(spark):
    sections = [0, 1, 2, 3] * 250 + [4] * 5
    bodies = [generate_text(seed) for seed in range(len(sections))]
    rare_pages = [section_page(5, f"Story {index}") for index in range(4)]
    texts = collect_extracted_texts(
        make_pages_df(spark, [*map(section_page, sections, bodies), *rare_pages])
    )
    assert texts == [
        *bodies,
        *(f"Section 5 Story {index} Desk 5" for index in range(4)),
    ]


def test_article_repeated_across_templates_is_not_boilerplate(spark):
    bodies = (
        [generate_text(seed) for seed in range(40)]
        + [generate_text("everywhere")] * 8
        + [""]
    )
    rows = [section_page(index % 8, body) for index, body in enumerate(bodies)]
    assert collect_extracted_texts(make_pages_df(spark, rows)) == bodies


def test_duplicate_pages_are_not_boilerplate(spark):
    rows = [("http://a.example/", "<p>Copied</p>")] * 9 + [
        ("http://a.example/", "<p>Other</p>")
    ]
    assert collect_extracted_texts(make_pages_df(spark, rows)) == ["Copied"] * 9 + [
        "Other"
    ]


def test_keeps_common_sentence_but_removes_boilerplate_inside_article(spark):
    def make_page(index):
        return f"<article><p>Story {index}{'<p>Common' * (index < 7)}<div>Like us</div></article>"

    texts = collect_extracted_texts(
        make_pages_df(
            spark, [("http://a.example/", make_page(index)) for index in range(10)]
        )
    )
    assert texts == [f"Story {index}{' Common' * (index < 7)}" for index in range(10)]


@pytest.mark.parametrize(
    "junk", ["<a ", "<a b='", "<!--", "<script>", "</p>", "<li><b class=ad>"]
)
def test_parses_pathological_markup_in_linear_time(junk):
    assert [block.text for block in Outline("start" + junk * 50_000).blocks] == [
        "start"
    ]
