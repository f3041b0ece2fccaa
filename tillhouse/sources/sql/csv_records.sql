-- The records of the files whose quoting is sound, as lists of fields; the header is record 0.
-- A token is a field with the comma or line end after it. Quoting is sound if the tokens cover the file.
WITH texts AS (
    SELECT file_id,
        regexp_replace(content, '^\x{feff}', '') || if(ends_with(content, chr(10)), '', chr(13) || chr(10)) AS text
    FROM feed_files
    WHERE content != ''
), cut AS (
    SELECT *, regexp_extract_all(text, '("([^"]|"")*"|[^",\n]*?)(,|\r?\n)') AS tokens FROM texts
), tokens AS (
    SELECT file_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM cut
    WHERE array_to_string(tokens, '') = text
), fields AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS record_no
    FROM tokens
)
SELECT file_id, record_no,
    list(if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')) ORDER BY place) AS fields
FROM fields
GROUP BY ALL
