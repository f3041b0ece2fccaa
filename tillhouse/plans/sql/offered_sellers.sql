SELECT DISTINCT ON (sale_seller_id)
    sale_seller_id AS source_seller_id, seller_first_name AS first_name, seller_last_name AS last_name,
    seller_email AS email, seller_postal_code AS postal_code, seller_country AS country_name
FROM typed
WHERE sale_seller_id IS NOT NULL
ORDER BY sale_seller_id, row_id
