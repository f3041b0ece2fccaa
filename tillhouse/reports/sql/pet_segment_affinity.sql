SELECT pet_type, pet_segment, count(*) AS sale_rows, sum(total_price)::DECIMAL(24, 2) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY pet_type) AS share,
    share / (sum(count(*)) OVER (PARTITION BY pet_segment) / sum(count(*)) OVER ()) AS lift
FROM wh_sales LEFT JOIN {{stored_customers}} USING (customer_id) LEFT JOIN {{stored_products}} USING (product_id)
GROUP BY pet_type, pet_segment
