"""Brute-force DuckDB reference queries for the corpus jobs that have an exact expected result."""

import string


def _ascii_lower_sql(column: str) -> str:
    return (
        f"translate({column}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


def _tokenize_sql(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_ascii_lower_sql('text')}, '{pattern}'), [])"


_ALPHANUMERIC_WORDS_SQL = _tokenize_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NON_BLANK_WORDS_SQL = _tokenize_sql(r"[^\x20\x09-\x0D]+")

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
cut AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
located AS (SELECT row_number() OVER () AS n, page_id, {_ascii_lower_sql("host")} AS host, path FROM cut)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([w[i + 1 : i + n] FOR i IN range(len(w) - n + 1)]) AS phrase
    FROM items WHERE n > 0),
phrases AS (
    SELECT doc_id, n, unnest(range(len(w) - n + 1)) AS start,
           unnest([w[i + 1 : i + n] FOR i IN range(len(w) - n + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
          FROM phrases JOIN windows USING (n, phrase))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_NON_BLANK_WORDS_SQL} AS w FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([w[i + 1 : i + 4] FOR i IN range(greatest(len(w) - 3, 1))]) AS shingle
    FROM docs WHERE len(w) > 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
