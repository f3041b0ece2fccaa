SELECT full_date, count(*) AS sale_rows, sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DECIMAL(24, 2) AS revenue, count(DISTINCT store_id) AS stores,
    (sum(coalesce(sum(total_price), 0)) OVER (ORDER BY full_date))::DECIMAL(24, 2) AS running_revenue
FROM wh_sales JOIN wh_dates USING (date_id)
WHERE full_date BETWEEN DATE '2022-10-01' AND DATE '2023-03-31'
GROUP BY full_date
