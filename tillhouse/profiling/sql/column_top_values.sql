SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INTEGER AS rank,
    value, count(*) AS row_count, count(*) / (SELECT count(*) FROM feed_rows) AS row_share
FROM {{raw_cells}}
WHERE value IS NOT NULL
GROUP BY column_name, value
QUALIFY rank <= 10
