SELECT sale_month, seller_id, country_name, count(*) AS sale_rows, sum(total_price)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT customer_id) AS customers,
    (rank() OVER (PARTITION BY sale_month, country_name ORDER BY sum(total_price) DESC))::INTEGER AS rank
FROM {{dated_sales}} JOIN wh_sellers USING (seller_id)
WHERE total_price IS NOT NULL
GROUP BY sale_month, seller_id, country_name
