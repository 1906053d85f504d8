"""DuckDB reference queries that compute the deterministic corpus jobs' expected output without Spark.

Queries whose names end in `_CONTENT` omit the columns that depend on a decision learned from data.
"""

from string import ascii_lowercase, ascii_uppercase

_SPACE = r"\x20\x09-\x0D"


def _ascii_lower_sql(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _ngrams_sql(table: str, key: str) -> str:
    """Build a query for every n-gram and its position, given a table with `words` and `width` (n)."""
    return f"""SELECT {key}, place, width, string_agg(word, ' ') OVER (PARTITION BY {key}, width
        ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS run
    FROM (SELECT {key}, width, size, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, len(words) AS size FROM {table}))
    QUALIFY place + width - 1 <= size"""


_NORMALIZED_WORDS = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (
    SELECT row_number() OVER () AS number, item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words,
        least(len(words), 13) AS width
    FROM benchmark
),
windows AS ({_ngrams_sql("items", "number, item")}),
runs AS ({_ngrams_sql("docs, (SELECT DISTINCT width FROM windows)", "doc_id")}),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(runs.place, runs.place + width)) AS word
        FROM runs JOIN windows USING (run, width))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^{_SPACE}]+') AS words,
        least(len(words), 2) AS width
    FROM documents
),
shingles AS (
    SELECT doc_id, run, count(*) OVER (PARTITION BY doc_id) AS size
    FROM ({_ngrams_sql("docs", "doc_id")}) GROUP BY doc_id, run
),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(origin, doc_id) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT origin, other FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id, (SELECT count(*) FROM shingles WHERE doc_id = origin) AS n_shingles,
    component_id, origin = component_id AS kept
FROM (SELECT origin, min(doc_id) AS component_id FROM reached GROUP BY origin)"""

DEDUPLICATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS plain
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
shared AS (
    SELECT plain, max(doc_id) AS keeper FROM lines WHERE length(plain) >= 40
    GROUP BY plain HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper != doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
        FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM lines LEFT JOIN shared USING (plain) GROUP BY doc_id"""

RULE_MEASURES_CONTENT = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^{_SPACE}]+') AS words,
        [one FOR one IN string_split(body, chr(10)) IF regexp_matches(one, '[^{_SPACE}]')] AS lines
    FROM documents
),
runs AS ({_ngrams_sql("docs, (SELECT 8 AS width)", "doc_id")}),
repeated AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word
        FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[{_SPACE}]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN repeated USING (doc_id)"""
