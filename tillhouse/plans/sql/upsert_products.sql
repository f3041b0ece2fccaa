WITH typed AS {{typed_deliveries}}
SELECT source_product_id, product_id AS stored_id, * EXCLUDE (source_product_id) FROM {{stored_products}}
UNION ALL BY NAME
SELECT *, (SELECT greatest(0, max(product_id)) FROM wh_products) + row_number() OVER (ORDER BY source_product_id) AS product_id
FROM {{offered_products}} ANTI JOIN wh_products USING (source_product_id)
