SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
        ELSE 'all' END AS level,
    year, quarter, month, count(*) AS sale_rows, sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DECIMAL(24, 2) AS revenue, count(DISTINCT customer_id) AS customers
FROM wh_sales LEFT JOIN wh_dates USING (date_id)
GROUP BY ROLLUP (year, quarter, month)
