WITH typed AS {{typed_deliveries}}
SELECT store_key, store_id AS stored_id, * EXCLUDE (store_key) FROM {{stored_stores}}
UNION ALL BY NAME
SELECT *, (SELECT greatest(0, max(store_id)) FROM wh_stores) + row_number() OVER (ORDER BY store_key) AS store_id
FROM {{offered_stores}} ANTI JOIN wh_stores USING (store_key)
