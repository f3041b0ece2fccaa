-- One row for each field of each staged row.
SELECT row_id, column_name, raw_value, nullif(trim(raw_value, ' '), '') AS value
FROM feed_rows UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
