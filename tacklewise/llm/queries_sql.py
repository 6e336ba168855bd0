"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM texts
), windows AS (
    SELECT doc_id, place, sha256(array_to_string(words[place:place + 49], ' ')) AS content
    FROM places WHERE place + 49 <= len(words)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(words[place], ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, place, width,
        array_to_string(words[place:place + width - 1], ' ') AS content
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM texts, widths
        WHERE NOT is_item OR width = least(len(words), 10))
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id,
        unnest(range(document.place, document.place + document.width)) AS place
    FROM windows AS document JOIN windows AS item USING (content)
    WHERE item.is_item AND NOT document.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM texts)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
