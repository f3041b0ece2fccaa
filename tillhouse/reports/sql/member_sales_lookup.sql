SELECT entity, sales_fact_id, source_row_id, source_customer_id, source_product_id, product_name,
    full_date AS sale_date, quantity, total_price, unit_price, count(*) AS row_count
FROM wh_sales
LEFT JOIN wh_customers USING (customer_id)
LEFT JOIN wh_products USING (product_id)
LEFT JOIN wh_dates USING (date_id)
JOIN (VALUES ('customer'), ('product')) entities(entity)
    ON if(entity = 'customer', source_customer_id IN (2, 4, 17), source_product_id IN (1, 4, 12))
GROUP BY ALL
