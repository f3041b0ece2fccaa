SELECT DISTINCT ON (sale_customer_id)
    sale_customer_id AS source_customer_id, customer_first_name AS first_name, customer_last_name AS last_name,
    customer_age AS age, customer_email AS email, customer_postal_code AS postal_code,
    customer_pet_name AS pet_name, customer_country AS country_name, customer_pet_type AS pet_type,
    customer_pet_breed AS pet_breed
FROM typed
WHERE sale_customer_id IS NOT NULL
ORDER BY sale_customer_id, row_id
