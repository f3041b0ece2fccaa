SELECT DISTINCT date_id, sale_date AS full_date, year(sale_date)::INTEGER AS year,
    quarter(sale_date)::INTEGER AS quarter, month(sale_date)::INTEGER AS month,
    day(sale_date)::INTEGER AS day_of_month
FROM typed
WHERE sale_date IS NOT NULL
