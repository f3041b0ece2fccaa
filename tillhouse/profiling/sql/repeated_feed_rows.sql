SELECT row_id, min(row_id) OVER same_record AS first_row_id, count(*) OVER same_record AS group_size
FROM (SELECT row_id, list_value(*COLUMNS(* EXCLUDE (row_id))) AS fields FROM feed_rows)
WINDOW same_record AS (PARTITION BY fields)
QUALIFY row_id > first_row_id
