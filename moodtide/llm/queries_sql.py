"""Independent DuckDB SQL reference implementations of corpus queries, used to verify results in tests."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranking AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranking = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW ranking AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id NULLS LAST) AS place,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, place, list_distinct(list_transform(
               range(greatest(len(words) - 4, least(len(words), 1))),
               lambda i: array_to_string(words[i + 1:i + 5], ' ')
           )) AS shingles
    FROM texts
), postings AS (
    SELECT place, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.place, b.place AS partner
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(place, origin) AS (
    SELECT place, place FROM sets
    UNION
    SELECT partner, origin FROM reached JOIN links USING (place)
), firsts AS (
    SELECT place, min(origin) AS origin, count(*) AS members FROM reached GROUP BY place
)
SELECT sets.doc_id, len(shingles) AS n_shingles, texts.doc_id AS component_id, members AS component_size,
       sets.place = origin AS kept
FROM sets JOIN firsts USING (place) JOIN texts ON texts.place = origin
"""
