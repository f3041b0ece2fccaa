SELECT wh_sales.*, full_date, date_trunc('month', full_date)::DATE AS sale_month
FROM wh_sales JOIN wh_dates USING (date_id)
WHERE full_date IS NOT NULL
