"""Extract the main text of web pages by removing site templates and boilerplate.

Every element subtree is hashed, the hashes are counted per host, and subtrees that recur on many
of a host's pages are removed. Boilerplate that varies between pages, such as ads and comments, and
the templates of hosts with few pages are detected from markers in the page's own markup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    lit,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starmart.llm.html_outline import BOILERPLATE_TAGS, Outline, Subtree
from starmart.llm.texts import apply_text_udf
from starmart.llm.urls import url_host
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize, temporary_tables

_HASH_LIST_FIELDS = ["blocks", "marked", "unmarked"]
_HASHES_TYPE = pa.struct(
    {"article": pa.int64(), **dict.fromkeys(_HASH_LIST_FIELDS, pa.list_(pa.int64()))}
)

# Key collisions are harmless: a page only receives extra template hashes from its own host.
_PAGE_KEY = ["host", "html_hash"]


@dataclass(frozen=True)
class FrequencyThreshold:
    """Minimum count and minimum fraction of a host's pages that a subtree must appear on."""

    pages: int
    share: float

    def is_met(self) -> Column:
        return col("pages") >= greatest(lit(self.pages), self.share * col("host_pages"))


_AROUND_ARTICLE_THRESHOLD = FrequencyThreshold(pages=3, share=0.5)
_WITHIN_ARTICLE_THRESHOLD = FrequencyThreshold(pages=5, share=0.9)
_MIN_DISTINCT_ARTICLES = 5


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return page_id, url and the extracted text for each row of `pages` (page_id, url, html).

    The text is the article's blocks in page order, joined by single spaces, with character
    references decoded and whitespace collapsed. It is empty for null html and for template-only
    pages. A page without a host has no template. `templates` defaults to the result of
    `detect_site_templates` on the same pages. Duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    keyed_pages = _with_page_key(pages.select("page_id", "url", "html"))
    with temporary_tables(pages.sparkSession) as save_result:
        page_hashes = materialize(_compute_page_hashes(keyed_pages), "hashes")
        if templates is None:
            templates = _find_template_subtrees(
                page_hashes,
                _AROUND_ARTICLE_THRESHOLD,
                _WITHIN_ARTICLE_THRESHOLD,
                _MIN_DISTINCT_ARTICLES,
            )
        # Subtrees marked as boilerplate are always removed, so only look up the unmarked ones.
        subtrees = page_hashes.select(*_PAGE_KEY, explode("unmarked").alias("subtree"))
        agg_exprs = (
            collect_set(when(col(scope), col("subtree"))).alias(scope)
            for scope in ("around", "within")
        )
        matches = lookup_join(subtrees, templates, ["host", "subtree"])
        page_templates = save_result(
            matches.groupBy(_PAGE_KEY).agg(*agg_exprs), "deleted"
        )
    text = apply_text_udf(
        _extract_batch_texts, "string", "html", col("around"), col("within")
    )
    return lookup_join(keyed_pages, page_templates, _PAGE_KEY, "left").select(
        "page_id", "url", text.alias("text")
    )


def detect_site_templates(
    pages: DataFrame,
    around: FrequencyThreshold = _AROUND_ARTICLE_THRESHOLD,
    within: FrequencyThreshold = _WITHIN_ARTICLE_THRESHOLD,
    min_articles: int = _MIN_DISTINCT_ARTICLES,
) -> DataFrame:
    """Return each host's template subtrees, flagged for removal `around` and `within` <article>.

    Outside <article> elements, a subtree is also removed if it appears with at least `min_articles`
    distinct articles, regardless of their share of the host, since a host may use many templates.
    Articles can legitimately share a sentence, so the threshold inside them is stricter. Duplicates
    of an article count as one page, so they are never classified as a template.
    """
    with temporary_tables(pages.sparkSession) as save_result:
        page_hashes = materialize(
            _compute_page_hashes(_with_page_key(pages.select("url", "html"))), "hashes"
        )
        return save_result(
            _find_template_subtrees(page_hashes, around, within, min_articles),
            "templates",
        )


def _with_page_key(pages: DataFrame) -> DataFrame:
    return pages.withColumns({"host": url_host("url"), "html_hash": xxhash64("html")})


def _compute_page_hashes(keyed_pages: DataFrame) -> DataFrame:
    schema = ", ".join(
        ["article bigint", *(f"{name} array<bigint>" for name in _HASH_LIST_FIELDS)]
    )
    hashes = apply_text_udf(_hash_pages, schema, "html").alias("hashes")
    return (
        keyed_pages.filter("host != ''")
        .select(*_PAGE_KEY, hashes)
        .select(*_PAGE_KEY, "hashes.*")
    )


def _find_template_subtrees(
    page_hashes: DataFrame,
    around: FrequencyThreshold,
    within: FrequencyThreshold,
    min_articles: int,
) -> DataFrame:
    # Append a null sentinel subtree to every page to compute host totals in the same shuffle.
    subtree = explode(
        array_append(concat("marked", "unmarked"), lit(None).cast("bigint"))
    )
    with temporary_tables(page_hashes.sparkSession) as save_result:
        originals = materialize(
            _find_original_articles(page_hashes, min_articles), "originals"
        )
        counts = (
            lookup_join(page_hashes, originals, ["host", "article"], "left")
            .select("host", "article", "is_original", subtree.alias("subtree"))
            .distinct()
            .groupBy("host", "subtree")
            .agg(count("*").alias("pages"), count("is_original").alias("articles"))
            .filter(col("pages") >= min(around.pages, within.pages, min_articles))
        )
        counts = materialize(counts, "subtrees")
        host_totals = counts.filter("subtree IS NULL").select(
            "host", counts.pages.alias("host_pages")
        )
        templates = lookup_join(
            counts.filter("subtree IS NOT NULL"), host_totals, ["host"]
        ).select(
            "host",
            "subtree",
            (around.is_met() | (col("articles") >= min_articles)).alias("around"),
            within.is_met().alias("within"),
        )
        return save_result(templates.filter(col("around") | col("within")), "templates")


def _find_original_articles(page_hashes: DataFrame, min_articles: int) -> DataFrame:
    """Return articles with a text block found in fewer than `min_articles` of their host's articles.

    One article served in many unmarked templates hashes as many articles, none with original text.
    Counting those would cause the article to be removed along with the templates.
    """
    block_key = ["host", "block"]
    blocks = page_hashes.select("host", "article", explode("blocks").alias("block"))
    counts = blocks.distinct().groupBy(block_key).count()
    frequent_blocks = materialize(
        counts.filter(col("count") >= min_articles).select(block_key), "blocks"
    )
    originals = (
        lookup_join(blocks, frequent_blocks, block_key, "anti")
        .select("host", "article")
        .distinct()
    )
    return originals.withColumn("is_original", lit(True))


def _hash_pages(pages: list[bytes]) -> pa.Array:
    def hash_text(text: str) -> int:
        return xxh3_64_intdigest(text) >> 1

    def hash_page(page: Outline) -> tuple[int, list[int], list[int], list[int]]:
        is_unmarked = _non_boilerplate_mask(page)
        blocks = _select_main_blocks(page, is_unmarked)
        cum_unmarked = [0, *is_unmarked.cumsum().tolist()]
        unmarked = {
            subtree.digest
            for subtree in page.subtrees
            if cum_unmarked[subtree.end] > cum_unmarked[subtree.first]
        }
        marked = {subtree.digest for subtree in page.subtrees} - unmarked
        return (
            hash_text(" ".join(blocks)),
            [*set(map(hash_text, blocks))],
            [*marked],
            [*unmarked],
        )

    return pa.array([hash_page(Outline(html.decode())) for html in pages], _HASHES_TYPE)


def _extract_batch_texts(pages: list[bytes], around: list, within: list) -> pa.Array:
    texts = [
        _extract_page_text(
            Outline(html.decode()), set(around_hashes or ()), set(within_hashes or ())
        )
        for html, around_hashes, within_hashes in zip(pages, around, within)
    ]
    return pa.array(texts, pa.string())


def _extract_page_text(page: Outline, around: Set[int], within: Set[int]) -> str:
    """Return the page's main content text with template and boilerplate subtrees removed."""
    in_article = _tag_mask(page, "article")
    template_subtrees = [
        subtree
        for subtree in page.subtrees
        if subtree.digest in (within if in_article[subtree.first] else around)
    ]
    return " ".join(
        _select_main_blocks(
            page, _non_boilerplate_mask(page) & ~_subtree_mask(page, template_subtrees)
        )
    )


def _non_boilerplate_mask(page: Outline) -> np.ndarray:
    """Return a mask of the blocks that remain after boilerplate removal."""
    boilerplate = list(
        _find_boilerplate_subtrees(page, _block_lengths(page), _tag_mask(page, "h1"))
    )
    keep_mask = ~_subtree_mask(
        page, (subtree for subtree in boilerplate if subtree.marks != {"header"})
    )
    if headers := [subtree for subtree in boilerplate if subtree.marks == {"header"}]:
        in_heading = _tag_mask(page, "h1", "h2", "h3", "h4", "h5", "h6")
        keep_mask &= (in_heading & _tag_mask(page, "article", "main")) | ~_subtree_mask(
            page, headers
        )
    return keep_mask


def _select_main_blocks(page: Outline, candidate_mask: np.ndarray) -> list[str]:
    """Return the text of each candidate block in the page's main content area."""
    keep_mask = candidate_mask.copy()
    is_prose = np.array([not block.is_links for block in page.blocks], bool)
    in_article, in_main, in_headline = (
        _tag_mask(page, tag) for tag in ("article", "main", "h1")
    )
    for in_landmark in (in_article, in_main):
        if (keep_mask & is_prose & in_landmark).any():
            keep_mask &= in_landmark
            break
    else:
        cum_prose = np.cumsum(keep_mask & is_prose)
        in_prose_span = (cum_prose > 0) & (cum_prose < cum_prose.max(initial=0))
        keep_mask &= is_prose | in_headline | (in_prose_span & _tag_mask(page, "p"))
        keep_mask &= _find_headline_section(
            page, _block_lengths(page) * keep_mask, keep_mask & in_headline
        )
    return [block.text for block, keep in zip(page.blocks, keep_mask) if keep]


def _find_boilerplate_subtrees(
    page: Outline, lengths: np.ndarray, in_headline: np.ndarray
) -> Iterator[Subtree]:
    """Yield subtrees marked as boilerplate, except content wrappers like <div class="has-sidebar">."""
    cum_lengths, cum_headlines = (
        np.cumsum([0, *values]) for values in (lengths, in_headline)
    )
    landmark_start = -1
    for subtree in page.subtrees:
        tag = subtree.tag
        start = subtree.first
        end = subtree.end
        has_headline = cum_headlines[end] > cum_headlines[start]
        if tag in ("html", "body", "main") or (tag == "article" and has_headline):
            landmark_start = start
        has_main_content = (
            has_headline
            and 2 * (cum_lengths[end] - cum_lengths[start]) > cum_lengths[-1]
        )
        can_be_wrapper = tag == "form" or tag not in BOILERPLATE_TAGS
        if subtree.marks and not (
            can_be_wrapper and (landmark_start >= start or has_main_content)
        ):
            yield subtree


def _find_headline_section(
    page: Outline, lengths: np.ndarray, in_headline: np.ndarray
) -> np.ndarray:
    """Return a mask of the smallest element containing the headline and most of the other text.

    Falls back to the whole page if there is no such element.
    """
    cum_lengths = np.cumsum([0, *(lengths * ~in_headline)])
    headline_indices = np.flatnonzero(in_headline)
    for subtree in page.subtrees if len(headline_indices) else ():
        has_most_text = (
            2 * (cum_lengths[subtree.end] - cum_lengths[subtree.first])
            > cum_lengths[-1]
        )
        if has_most_text and subtree.first <= headline_indices[0] < subtree.end:
            return _subtree_mask(page, [subtree])
    return np.ones(len(page.blocks), bool)


def _block_lengths(page: Outline) -> np.ndarray:
    return np.array([len(block.text) for block in page.blocks], int)


def _tag_mask(page: Outline, *tags: str) -> np.ndarray:
    return _subtree_mask(
        page, (subtree for subtree in page.subtrees if subtree.tag in tags)
    )


def _subtree_mask(page: Outline, subtrees: Iterable[Subtree]) -> np.ndarray:
    """Return a mask of the blocks covered by any of the given subtrees."""
    depth_deltas = np.zeros(len(page.blocks) + 1, int)
    for subtree in subtrees:
        depth_deltas[subtree.first] += 1
        depth_deltas[subtree.end] -= 1
    return depth_deltas[:-1].cumsum() > 0
