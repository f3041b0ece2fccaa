WITH staged AS (SELECT DISTINCT * EXCLUDE (staged_at) FROM feed_batches)
FROM {{typed_rows}}
