"""Reference DuckDB queries for four reports that do not use a trained model.

The queries enumerate every window and compare every pair, so they are meant for small tables with
unique ids. The tests validate the Spark jobs against them.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS})"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words,
        least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item_id::VARCHAR AS item, width,
        array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS place FROM items)
), windows AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
        (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS hit
        FROM windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

REPEATED_WORDS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, {_NON_WHITESPACE_PATTERN}) AS words FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS phrase, count(*) OVER onward AS width
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
        width = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_late
    FROM windows
), judged AS (
    SELECT *,
        bool_or(is_late) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER onward = 4 OR place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reach (origin, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT origin, partner FROM reach JOIN links USING (doc_id)
)
SELECT origin AS doc_id, (SELECT count(*) FROM shingles WHERE doc_id = origin) AS n_shingles,
    min(reach.doc_id) AS component_id
FROM reach
GROUP BY origin
"""
