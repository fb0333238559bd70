"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from trendboard.llm.queries import URL_RULES

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
items AS (SELECT item_id, words, least(len(words), 13) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0),
sized AS (
    SELECT * FROM items UNION ALL BY NAME
    SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM texts WHERE doc_id IS NOT NULL),
windows AS (
    SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM sized),
hits AS (
    SELECT found.doc_id, item.item_id::VARCHAR AS item, unnest(range(found.start, found.start + found.width)) AS word_no
    FROM windows found JOIN windows item USING (phrase) WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL),
totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
"""
