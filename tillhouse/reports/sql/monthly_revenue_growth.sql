WITH monthly AS (
    SELECT category, sale_month, sum(total_price)::DECIMAL(24, 2) AS revenue
    FROM {{dated_sales}} LEFT JOIN {{stored_products}} USING (product_id)
    WHERE total_price IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, last_month.revenue AS previous_month, last_year.revenue AS previous_year,
    if(previous_month > 0, this.revenue::DOUBLE / previous_month::DOUBLE, NULL) AS month_ratio,
    if(previous_year > 0, this.revenue::DOUBLE / previous_year::DOUBLE, NULL) AS year_ratio
FROM monthly AS this
LEFT JOIN monthly AS last_month ON last_month.category IS NOT DISTINCT FROM this.category
    AND last_month.sale_month = this.sale_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS last_year ON last_year.category IS NOT DISTINCT FROM this.category
    AND last_year.sale_month = this.sale_month - INTERVAL 12 MONTH
