SELECT source_row_id, count(*) AS row_count, count(DISTINCT sales_fact_id) AS fact_ids,
    min(sales_fact_id) AS first_fact_id,
    coalesce(sum(total_price) FILTER (place > 1), 0)::DECIMAL(24, 2) AS surplus_total
FROM (SELECT *, row_number() OVER (PARTITION BY source_row_id ORDER BY sales_fact_id) AS place FROM wh_sales)
WHERE source_row_id IS NOT NULL
GROUP BY source_row_id
HAVING count(*) > 1
