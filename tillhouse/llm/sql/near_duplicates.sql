WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT doc_id, unnest(words[:greatest(len(words) - 2, 1)]) AS first, unnest(words[2:]) AS second,
        unnest(words[3:]) AS third
    FROM worded
), held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, concat_ws(' ', first, second, third) AS shingle FROM shingled WHERE first IS NOT NULL)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM held WHERE held.doc_id = reachable.doc_id) AS n_shingles,
    min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable
GROUP BY doc_id
