SELECT date_id, count(*) AS fact_rows, count(DISTINCT sale_customer_id) AS customers,
    count(DISTINCT sale_product_id) AS products, sum(sale_quantity)::BIGINT AS quantity,
    sum(sale_total_price)::DECIMAL(24, 2) AS total_price
FROM {{typed_staging}}
WHERE loadable
GROUP BY date_id
