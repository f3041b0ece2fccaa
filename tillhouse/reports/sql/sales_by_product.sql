SELECT product_id, product_name, rating, category, brand, count(sales_fact_id) AS sale_rows,
    sum(quantity)::BIGINT AS quantity, sum(total_price)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT customer_id) AS customers, sum(unit_price)::DOUBLE / count(unit_price) AS mean_unit_price
FROM {{stored_products}} LEFT JOIN wh_sales USING (product_id)
GROUP BY ALL
