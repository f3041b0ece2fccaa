SELECT DISTINCT ON (sale_customer_id)
    sale_customer_id AS source_customer_id, row_id AS first_row_id,
    max(row_id) OVER (PARTITION BY sale_customer_id) AS last_row_id,
    customer_first_name AS first_name, customer_last_name AS last_name, customer_email AS email,
    customer_postal_code AS postal_code, customer_country AS country_name, customer_pet_type AS pet_type
FROM {{typed_deliveries}}
WHERE sale_customer_id IS NOT NULL
ORDER BY sale_customer_id, row_id
