"""DuckDB reference SQL for the near-duplicate query. Compares every pair of documents that share a shingle."""

from string import ascii_lowercase, ascii_uppercase

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
                                      lead(word, 3) OVER own, lead(word, 4) OVER own) AS shingle
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY place < greatest(n - 4, 1)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes of_a ON of_a.doc_id = a JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * shared >= 85 * (of_a.n_shingles + of_b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""
