"""DuckDB reference SQL for testing the corpus queries that have exact results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS span FROM items WHERE len(words) > 0),
windows AS (
    SELECT item_id, span, unnest(list_transform(
        range(1, len(words) - span + 2),
        lambda i: array_to_string(words[i:i + span - 1], ' '))) AS passage
    FROM sized),
stretches AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS start, unnest(list_transform(
        range(1, len(words) - span + 2),
        lambda i: array_to_string(words[i:i + span - 1], ' '))) AS passage
    FROM texts, (SELECT DISTINCT span FROM sized)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + span)) AS word
    FROM stretches JOIN windows USING (span, passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other),
components AS (
    SELECT doc_id, min(other) AS component_id, count(*) AS component_size
    FROM reach GROUP BY doc_id),
degrees AS (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, component_size,
       coalesce(n_links, 0) AS n_links
FROM components LEFT JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id)
"""
