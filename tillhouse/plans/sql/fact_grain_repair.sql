SELECT DISTINCT *
FROM wh_sales
QUALIFY source_row_id IS NULL OR sales_fact_id = min(sales_fact_id) OVER (PARTITION BY source_row_id)
