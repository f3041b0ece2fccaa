-- The distinct cities in the rows of `typed`, each with the first batch that has it.
SELECT city_name, state_province, country_name, min(batch_id) AS batch_id
FROM (
    SELECT batch_id, store_city AS city_name, coalesce(store_state, '') AS state_province,
        store_country AS country_name
    FROM typed
    UNION ALL
    SELECT batch_id, supplier_city, '', supplier_country FROM typed
)
WHERE city_name IS NOT NULL AND country_name IS NOT NULL
GROUP BY ALL
