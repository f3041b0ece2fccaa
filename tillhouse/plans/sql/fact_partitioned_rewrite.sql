SELECT year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month, count(*) AS sale_rows,
    sum(quantity)::BIGINT AS quantity, sum(total_price)::DECIMAL(24, 2) AS revenue,
    min(full_date) AS first_date, max(full_date) AS last_date
FROM wh_sales LEFT JOIN wh_dates USING (date_id)
GROUP BY 1, 2
