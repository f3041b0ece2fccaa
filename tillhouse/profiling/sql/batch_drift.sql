WITH baseline AS MATERIALIZED {{raw_cells}},
delivered AS (
    SELECT batch_id, column_name, nullif(trim(raw_value, ' '), '') AS value
    FROM (SELECT DISTINCT * FROM feed_batches)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_id, staged_at))))
)
SELECT batch_id, column_name, count(*) AS batch_rows, count(*) - count(value) AS missing_rows,
    missing_rows / batch_rows AS missing_share, any_value(share) AS baseline_missing_share,
    count(DISTINCT value) AS distinct_values, count(DISTINCT value) FILTER (known IS NULL) AS new_values
FROM delivered
LEFT JOIN (SELECT DISTINCT column_name, value, true AS known FROM baseline) USING (column_name, value)
LEFT JOIN (SELECT column_name, count(*) FILTER (value IS NULL) / count(*) AS share FROM baseline GROUP BY 1)
    USING (column_name)
GROUP BY batch_id, column_name
