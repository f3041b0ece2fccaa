WITH products AS (
    SELECT DISTINCT ON (source_product_id) source_product_id, category
    FROM {{stored_products}}
    ORDER BY source_product_id, product_id
)
SELECT sale_date, coalesce(category, 'Unknown') AS category, count(*) AS sale_rows,
    sum(sale_quantity)::BIGINT AS quantity, sum(sale_total_price)::DECIMAL(24, 2) AS revenue
FROM {{typed_deliveries}} LEFT JOIN products ON source_product_id = sale_product_id
WHERE loadable
GROUP BY 1, 2
