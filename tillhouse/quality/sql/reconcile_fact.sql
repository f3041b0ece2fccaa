SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS staged_rows,
    count(*) FILTER (loadable) AS fact_rows, count(*) FILTER (NOT loadable) AS rejected_rows,
    coalesce(sum(sale_quantity), 0)::BIGINT AS staged_quantity,
    coalesce(sum(sale_quantity) FILTER (loadable), 0)::BIGINT AS fact_quantity,
    coalesce(sum(sale_total_price), 0)::DECIMAL(24, 2) AS staged_total,
    coalesce(sum(sale_total_price) FILTER (loadable), 0)::DECIMAL(24, 2) AS fact_total
FROM {{typed_staging}}
GROUP BY 1
