WITH typed AS MATERIALIZED {{typed_staging}},
ids AS (
    SELECT DISTINCT unnest(['customer', 'seller', 'product']) AS dimension,
        unnest([sale_customer_id, sale_seller_id, sale_product_id]) AS id
    FROM typed
), hashes AS (
    SELECT DISTINCT unnest(['store', 'supplier']) AS dimension, unnest([store_key, supplier_key]) AS hash FROM typed
)
SELECT dimension, id::VARCHAR AS natural_key, row_number() OVER (PARTITION BY dimension ORDER BY id) AS surrogate_id
FROM ids
WHERE id IS NOT NULL
UNION ALL
SELECT dimension, hash, row_number() OVER (PARTITION BY dimension ORDER BY hash) FROM hashes
