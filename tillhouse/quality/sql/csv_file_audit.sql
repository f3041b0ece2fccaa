WITH counted AS (
    SELECT file_id, count(*) - 1 AS records, count(*) FILTER (record_no > 0 AND len(fields) != 50) AS ragged_records,
        bool_or(record_no = 0 AND fields IS NOT DISTINCT FROM (
            SELECT list(column_name)[2:] FROM (DESCRIBE feed_rows)
        )) AS header_matches
    FROM {{csv_records}}
    GROUP BY file_id
    UNION ALL
    SELECT file_id, 0, 0, false FROM feed_files WHERE content = ''
)
SELECT file_id, file_name,
    CASE WHEN records IS NULL THEN 'broken_quoting' WHEN ragged_records > 0 THEN 'ragged'
         WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status,
    records, ragged_records, header_matches,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS repeat_of
FROM feed_files LEFT JOIN counted USING (file_id)
