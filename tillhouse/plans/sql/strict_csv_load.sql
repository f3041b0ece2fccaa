WITH judged AS MATERIALIZED {{strictly_accepted_rows}},
loaded AS (
    SELECT *,
        file_id = min(file_id) OVER (PARTITION BY sale_customer_id) AS new_customer,
        file_id = min(file_id) OVER (PARTITION BY sale_product_id) AS new_product,
        file_id = min(file_id) OVER (PARTITION BY store_key) AS new_store
    FROM judged
    WHERE bad_record IS NULL
)
SELECT file_id, file_name,
    CASE WHEN audit.status NOT IN ('ok', 'empty') THEN 'bad_file'
         WHEN faults.bad_record IS NOT NULL THEN 'bad_value' ELSE 'loaded' END AS status,
    faults.bad_record, faults.bad_column,
    count(row_id) AS staged_rows, count(*) FILTER (loadable) AS fact_rows,
    coalesce(sum(sale_total_price) FILTER (loadable), 0)::DECIMAL(24, 2) AS total_price,
    count(DISTINCT sale_customer_id) FILTER (new_customer) AS new_customers,
    count(DISTINCT sale_product_id) FILTER (new_product) AS new_products,
    count(DISTINCT store_key) FILTER (new_store) AS new_stores
FROM {{csv_file_audit}} audit
LEFT JOIN (SELECT DISTINCT file_id, bad_record, bad_column FROM judged) faults USING (file_id)
LEFT JOIN loaded USING (file_id)
GROUP BY ALL
