-- Each field of a sale is read back from one staged row: its own, or the first one of its member.
WITH typed AS MATERIALIZED {{typed_staging}},
cells AS MATERIALIZED (
    SELECT row_id, column_name, nullif(value, CASE
        WHEN column_name SIMILAR TO 'product_(category|brand|material|size|color)|pet_category' THEN 'Unknown'
        WHEN column_name = 'product_name' THEN 'Unknown product'
        WHEN column_name = 'store_name' THEN '(unknown store)'
        WHEN column_name = 'supplier_name' THEN '(unnamed supplier)'
    END) AS value
    FROM (
        SELECT row_id, COLUMNS(
            * EXCLUDE (row_id, batch_id, id, product_quantity, store_key, supplier_key, loadable, date_id)
        )::VARCHAR
        FROM typed
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), origins AS (
    SELECT row_id AS sale, store_city IS NOT NULL AND store_country IS NOT NULL AS has_city,
        min(row_id) OVER (PARTITION BY sale_customer_id) AS customer,
        min(row_id) OVER (PARTITION BY sale_seller_id) AS seller,
        min(row_id) OVER (PARTITION BY sale_product_id) AS product,
        min(row_id) OVER (PARTITION BY store_key) AS store,
        min(row_id) OVER (PARTITION BY supplier_key) AS supplier
    FROM typed
    QUALIFY loadable
), pairs AS (
    SELECT sale, sent.column_name, sent.value AS was,
        if(has_city OR sent.column_name NOT IN ('store_city', 'store_state', 'store_country'), kept.value, NULL) AS now
    FROM origins
    JOIN cells sent ON sent.row_id = sale
    JOIN cells kept ON kept.column_name = sent.column_name AND kept.row_id = CASE split_part(sent.column_name, '_', 1)
        WHEN 'customer' THEN customer WHEN 'seller' THEN seller WHEN 'store' THEN store WHEN 'supplier' THEN supplier
        WHEN 'sale' THEN sale ELSE if(sent.column_name = 'product_price', sale, product)
    END
)
SELECT column_name,
    CASE WHEN was IS NOT DISTINCT FROM now THEN 'same' WHEN was IS NULL THEN 'filled_in'
        WHEN now IS NULL THEN 'lost' ELSE 'replaced' END AS outcome,
    count(*) AS sale_rows, min(sale) AS first_row_id
FROM pairs
GROUP BY ALL
