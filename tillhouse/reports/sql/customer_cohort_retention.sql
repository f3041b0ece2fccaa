WITH bought AS (
    SELECT customer_id, sale_month, min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {{dated_sales}} SEMI JOIN wh_customers USING (customer_id)
    WHERE quantity > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
