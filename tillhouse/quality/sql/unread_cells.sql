-- The cells of typed fields that give no value.
WITH unread AS (
    SELECT row_id, COLUMNS('^sale_|_price$|_date$|_age$|_weight$|_rating$|_reviews$') IS NULL FROM {{typed_staging}}
)
SELECT row_id, column_name, raw_value, value
FROM (FROM unread UNPIVOT (is_unread FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
JOIN {{raw_cells}} USING (row_id, column_name)
WHERE is_unread
