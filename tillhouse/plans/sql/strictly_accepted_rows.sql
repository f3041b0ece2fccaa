-- The typed rows of the sound files. Those of a file with an invalid value have the place of its first one.
WITH accepted AS MATERIALIZED {{accepted_csv_rows}},
invalid AS (WITH feed_rows AS (SELECT * EXCLUDE (file_id, record_no) FROM accepted) FROM {{strict_load_validation}}),
fields AS (SELECT list(column_name) AS names FROM (DESCRIBE feed_rows)),
faults AS (
    SELECT DISTINCT ON (file_id) file_id, record_no AS bad_record, column_name AS bad_column
    FROM invalid JOIN accepted USING (row_id), fields
    ORDER BY file_id, record_no, list_position(names, column_name)
),
staged AS (SELECT * EXCLUDE (file_id, record_no), 0 AS batch_id FROM accepted)
FROM (SELECT row_id, file_id, record_no FROM accepted) JOIN {{typed_rows}} USING (row_id) LEFT JOIN faults USING (file_id)
