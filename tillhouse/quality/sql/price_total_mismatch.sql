SELECT DISTINCT sales_fact_id, source_row_id, product_id, total_price,
    (quantity * unit_price::DECIMAL(26, 2))::DECIMAL(26, 2) AS expected_total,
    (total_price - expected_total)::DECIMAL(26, 2) AS difference
FROM wh_sales
WHERE difference != 0
