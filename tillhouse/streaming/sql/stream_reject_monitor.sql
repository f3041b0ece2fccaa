SELECT staged_at::DATE AS staged_day, count(*) AS deliveries, count(DISTINCT row_id) AS distinct_rows,
    count(DISTINCT row_id) FILTER (NOT loadable) AS rejected_rows,
    count(DISTINCT row_id) FILTER (staged_at::DATE - sale_date > 7) AS late_rows,
    rejected_rows / distinct_rows AS reject_share
FROM (SELECT row_id, staged_at FROM feed_batches) JOIN {{typed_deliveries}} USING (row_id)
GROUP BY 1
