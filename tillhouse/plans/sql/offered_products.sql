SELECT DISTINCT ON (sale_product_id)
    sale_product_id AS source_product_id, coalesce(product_name, 'Unknown product') AS product_name,
    product_description AS description, product_weight AS weight_kg, product_rating AS rating,
    product_reviews AS reviews_count, product_release_date AS release_date, product_expiry_date AS expiry_date,
    coalesce(product_category, 'Unknown') AS category, coalesce(product_brand, 'Unknown') AS brand,
    coalesce(product_material, 'Unknown') AS material, coalesce(product_size, 'Unknown') AS size,
    coalesce(product_color, 'Unknown') AS color, coalesce(pet_category, 'Unknown') AS pet_segment
FROM typed
WHERE sale_product_id IS NOT NULL
ORDER BY sale_product_id, row_id
