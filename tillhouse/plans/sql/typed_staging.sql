WITH staged AS (SELECT *, 0 AS batch_id FROM feed_rows)
FROM {{typed_rows}}
