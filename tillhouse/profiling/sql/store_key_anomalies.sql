WITH described AS (
    SELECT store_key, row_id,
        [store_name, store_location, store_city, store_state, store_country, store_phone, store_email] AS description
    FROM {{typed_staging}}
), anomalies AS (
    SELECT store_key, 'collision' AS anomaly FROM described GROUP BY store_key HAVING count(DISTINCT description) > 1
    UNION
    SELECT store_key, 'split' FROM described QUALIFY count(DISTINCT store_key) OVER (PARTITION BY description) > 1
)
SELECT store_key, anomaly, count(*) AS row_count, min(row_id) AS first_row_id
FROM anomalies JOIN described USING (store_key)
GROUP BY ALL
