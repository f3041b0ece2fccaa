WITH members AS (
    (
        SELECT DISTINCT ON (source_customer_id) 'wh_customers' AS table_name, customer_id AS member_id,
            source_customer_id AS source_id, first_name AS customer_first_name, last_name AS customer_last_name,
            age::VARCHAR AS customer_age, email AS customer_email, postal_code AS customer_postal_code,
            pet_name AS customer_pet_name, country_name AS customer_country, pet_type AS customer_pet_type,
            pet_breed AS customer_pet_breed
        FROM {{stored_customers}} ORDER BY source_customer_id, customer_id
    ) UNION ALL BY NAME (
        SELECT DISTINCT ON (source_seller_id) 'wh_sellers' AS table_name, seller_id AS member_id,
            source_seller_id AS source_id, first_name AS seller_first_name, last_name AS seller_last_name,
            email AS seller_email, postal_code AS seller_postal_code, country_name AS seller_country
        FROM wh_sellers ORDER BY source_seller_id, seller_id
    ) UNION ALL BY NAME (
        SELECT DISTINCT ON (source_product_id) 'wh_products' AS table_name, product_id AS member_id,
            source_product_id AS source_id, product_name, description AS product_description,
            weight_kg::VARCHAR AS product_weight, rating::VARCHAR AS product_rating,
            reviews_count::VARCHAR AS product_reviews, release_date::VARCHAR AS product_release_date,
            expiry_date::VARCHAR AS product_expiry_date, category AS product_category, brand AS product_brand,
            material AS product_material, size AS product_size, color AS product_color, pet_segment AS pet_category
        FROM {{stored_products}} ORDER BY source_product_id, product_id
    )
), stored AS (
    FROM members
    UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, member_id, source_id))))
), delivered AS (
    SELECT column_name, arg_max(value, row_id) AS delivered_value, max(row_id) AS row_id,
        CASE split_part(column_name, '_', 1)
            WHEN 'customer' THEN sale_customer_id WHEN 'seller' THEN sale_seller_id ELSE sale_product_id
        END AS source_id,
        'wh_' || replace(split_part(column_name, '_', 1), 'pet', 'product') || 's' AS table_name
    FROM (
        SELECT row_id, COLUMNS('^sale_.*_id$'), COLUMNS('^(customer|seller|product|pet)_')::VARCHAR
        FROM {{typed_deliveries}}
    ) UNPIVOT (value FOR column_name IN (COLUMNS('^(customer|seller|product|pet)_')))
    WHERE column_name NOT IN ('product_price', 'product_quantity')
        AND NOT (column_name = 'product_name' AND value = 'Unknown product')
        AND NOT (column_name SIMILAR TO '.*_(category|brand|material|size|color)' AND value = 'Unknown')
    GROUP BY ALL
)
SELECT table_name, member_id, column_name, stored_value, delivered_value, row_id
FROM stored JOIN delivered USING (table_name, source_id, column_name)
WHERE delivered_value IS DISTINCT FROM stored_value
