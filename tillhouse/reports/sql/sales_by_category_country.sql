WITH typed AS {{typed_staging}}
SELECT category, if(store_city IS NULL, NULL, store_country) AS country_name, count(*) AS sale_rows,
    sum(sale_quantity)::BIGINT AS quantity, sum(sale_total_price)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT sale_customer_id) AS customers
FROM typed JOIN {{offered_products}} ON source_product_id = sale_product_id
WHERE loadable
GROUP BY ALL
