WITH typed AS MATERIALIZED {{typed_deliveries}},
added(table_name, batch_id) AS (
    SELECT 'wh_lookups', min(batch_id)
    FROM (
        FROM {{label_occurrences}}
        UNION ALL
        SELECT batch_id, unnest(['category', 'brand', 'material', 'size', 'color', 'pet_segment']), 'Unknown'
        FROM typed
    ) ANTI JOIN wh_lookups USING (lookup_name, label)
    GROUP BY lookup_name, label
    UNION ALL
    SELECT 'wh_cities', batch_id
    FROM {{offered_cities}} ANTI JOIN {{stored_cities}} USING (city_name, state_province, country_name)
    UNION ALL
    SELECT 'wh_dates', min(batch_id) FROM typed ANTI JOIN wh_dates USING (date_id)
    WHERE date_id IS NOT NULL GROUP BY date_id
    UNION ALL
    SELECT 'wh_customers', min(batch_id) FROM typed ANTI JOIN wh_customers ON source_customer_id = sale_customer_id
    WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id
    UNION ALL
    SELECT 'wh_sellers', min(batch_id) FROM typed ANTI JOIN wh_sellers ON source_seller_id = sale_seller_id
    WHERE sale_seller_id IS NOT NULL GROUP BY sale_seller_id
    UNION ALL
    SELECT 'wh_products', min(batch_id) FROM typed ANTI JOIN wh_products ON source_product_id = sale_product_id
    WHERE sale_product_id IS NOT NULL GROUP BY sale_product_id
    UNION ALL
    SELECT 'wh_stores', min(batch_id) FROM typed ANTI JOIN wh_stores USING (store_key) GROUP BY store_key
    UNION ALL
    SELECT 'wh_suppliers', min(batch_id) FROM typed ANTI JOIN wh_suppliers USING (supplier_key) GROUP BY supplier_key
    UNION ALL
    SELECT 'wh_sales', batch_id FROM typed ANTI JOIN wh_sales ON source_row_id = row_id WHERE loadable
), slots AS (
    SELECT DISTINCT batch_id,
        unnest(['wh_lookups', 'wh_cities', 'wh_dates', 'wh_customers', 'wh_sellers', 'wh_products',
                'wh_stores', 'wh_suppliers', 'wh_sales']) AS table_name
    FROM feed_batches
)
SELECT batch_id, table_name, count(added.table_name) AS rows_added
FROM slots LEFT JOIN added USING (batch_id, table_name)
GROUP BY ALL
