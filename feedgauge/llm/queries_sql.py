"""DuckDB reference queries for the corpus report columns that have an exact definition."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAR_COPIES = f"""
WITH RECURSIVE
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
postings AS (SELECT DISTINCT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)"""

LICENSE_FAMILIES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
listed AS (
    SELECT DISTINCT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
named AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public'
             AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM listed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
found AS (
    SELECT doc_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM named WHERE label IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)"""
