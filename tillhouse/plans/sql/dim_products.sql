WITH typed AS {{typed_staging}}
SELECT row_number() OVER (ORDER BY source_product_id) AS product_id, * FROM {{offered_products}}
