WITH distances AS (
    SELECT product_id, quantity, total_price, unnest(['before_release', 'after_expiry']) AS problem,
        unnest([release_date - full_date, full_date - expiry_date]) AS days
    FROM {{dated_sales}} JOIN wh_products USING (product_id)
)
SELECT product_id, problem, count(*) AS sale_rows, sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DECIMAL(24, 2) AS revenue, max(days)::INTEGER AS max_days
FROM distances
WHERE days > 0 AND distances.quantity > 0
GROUP BY ALL
