WITH yearly AS (
    SELECT year(full_date)::INTEGER AS year, category, product_id, product_name,
        sum(total_price)::DECIMAL(24, 2) AS revenue
    FROM {{dated_sales}} JOIN {{stored_products}} USING (product_id)
    WHERE total_price IS NOT NULL
    GROUP BY ALL
)
SELECT year, category,
    (row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id))::INTEGER AS rank,
    product_id, product_name, revenue,
    (sum(revenue) OVER (PARTITION BY year, category))::DECIMAL(24, 2) AS category_revenue
FROM yearly
QUALIFY rank <= 10
