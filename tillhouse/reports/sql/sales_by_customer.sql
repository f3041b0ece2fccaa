SELECT customer_id, source_customer_id, country_name, count(sales_fact_id) AS sale_rows,
    sum(quantity)::BIGINT AS quantity, sum(total_price)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT product_id) AS products, min(full_date) AS first_date, max(full_date) AS last_date
FROM wh_customers LEFT JOIN wh_sales USING (customer_id) LEFT JOIN wh_dates USING (date_id)
GROUP BY ALL
