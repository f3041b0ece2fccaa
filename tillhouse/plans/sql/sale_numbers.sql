-- Numbers step like the row ids within a stretch of 2^20, and by one from each stretch to the next.
SELECT row_id, (sum(step) OVER (ORDER BY row_id))::bigint AS number
FROM (
    SELECT row_id, lag(row_id) OVER (ORDER BY row_id) AS previous,
        CASE WHEN previous >> 20 = row_id >> 20 THEN row_id - previous ELSE 1 END AS step
    FROM (SELECT DISTINCT row_id FROM typed)
)
