WITH typed AS MATERIALIZED (
    SELECT *, batch_id IN (SELECT DISTINCT batch_id FROM feed_batches ORDER BY 1 LIMIT 1 OFFSET 1) AS withdrawn
    FROM {{typed_deliveries}}
), mentions(entity, natural_key, name, row_id, withdrawn) AS (
    SELECT 'sale', row_id::VARCHAR, NULL, row_id, withdrawn FROM typed WHERE loadable
    UNION ALL SELECT 'customer', sale_customer_id::VARCHAR, customer_last_name, row_id, withdrawn FROM typed
    UNION ALL SELECT 'seller', sale_seller_id::VARCHAR, seller_last_name, row_id, withdrawn FROM typed
    UNION ALL
    SELECT 'product', sale_product_id::VARCHAR, coalesce(product_name, 'Unknown product'), row_id, withdrawn FROM typed
    UNION ALL SELECT 'store', store_key, coalesce(store_name, '(unknown store)'), row_id, withdrawn FROM typed
    UNION ALL SELECT 'supplier', supplier_key, coalesce(supplier_name, '(unnamed supplier)'), row_id, withdrawn FROM typed
)
SELECT entity, natural_key, if(bool_and(withdrawn), 'removed', 'restated') AS action,
    min(row_id) FILTER (NOT withdrawn) AS first_row_id, first(name ORDER BY row_id) FILTER (NOT withdrawn) AS name
FROM mentions
WHERE natural_key IS NOT NULL
GROUP BY entity, natural_key
HAVING first(withdrawn ORDER BY row_id)
