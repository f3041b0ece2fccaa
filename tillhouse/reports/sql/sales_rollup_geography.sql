SELECT CASE grouping(country_name, state_province, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
        WHEN 3 THEN 'country' ELSE 'all' END AS level,
    country_name, state_province, city_name, count(*) AS sale_rows, sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DECIMAL(24, 2) AS revenue, count(DISTINCT store_id) AS stores
FROM wh_sales LEFT JOIN {{stored_stores}} USING (store_id)
GROUP BY ROLLUP (country_name, state_province, city_name)
