WITH ranges AS (
    SELECT supplier_id, count(*) AS products, sum(rating)::DOUBLE / count(rating) AS mean_rating
    FROM (SELECT DISTINCT supplier_id, product_id FROM wh_sales) JOIN wh_products USING (product_id)
    GROUP BY supplier_id
)
SELECT supplier_id, supplier_name, supplier.country_name, count(*) AS sale_rows,
    count(*) FILTER (quantity < 0) AS return_rows, sum(total_price)::DECIMAL(24, 2) AS revenue,
    coalesce(products, 0) AS products, mean_rating,
    count(*) FILTER (store.country_name != supplier.country_name) AS export_rows
FROM wh_suppliers supplier
JOIN wh_sales USING (supplier_id)
LEFT JOIN {{stored_stores}} store USING (store_id)
LEFT JOIN ranges USING (supplier_id)
GROUP BY ALL
