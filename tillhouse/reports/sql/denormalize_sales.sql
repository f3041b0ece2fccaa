SELECT sales_fact_id, source_row_id,
    customer.first_name AS customer_first_name, customer.last_name AS customer_last_name, age AS customer_age,
    customer.email AS customer_email, customer.country_name AS customer_country,
    customer.postal_code AS customer_postal_code, pet_type AS customer_pet_type, pet_name AS customer_pet_name,
    pet_breed AS customer_pet_breed,
    seller.first_name AS seller_first_name, seller.last_name AS seller_last_name, seller.email AS seller_email,
    seller.country_name AS seller_country, seller.postal_code AS seller_postal_code,
    product_name, category AS product_category, unit_price AS product_price, full_date AS sale_date,
    source_customer_id AS sale_customer_id, source_seller_id AS sale_seller_id,
    source_product_id AS sale_product_id, quantity AS sale_quantity, total_price AS sale_total_price,
    store_name, location_line AS store_location, store.city_name AS store_city, state_province AS store_state,
    store.country_name AS store_country, store.phone AS store_phone, store.email AS store_email,
    pet_segment AS pet_category, weight_kg AS product_weight, color AS product_color, size AS product_size,
    brand AS product_brand, material AS product_material, description AS product_description,
    rating AS product_rating, reviews_count AS product_reviews, release_date AS product_release_date,
    expiry_date AS product_expiry_date,
    supplier_name, contact AS supplier_contact, supplier.email AS supplier_email, supplier.phone AS supplier_phone,
    address_line AS supplier_address, supplier.city_name AS supplier_city, supplier.country_name AS supplier_country
FROM wh_sales
LEFT JOIN wh_dates USING (date_id)
LEFT JOIN {{stored_customers}} customer USING (customer_id)
LEFT JOIN wh_sellers seller USING (seller_id)
LEFT JOIN {{stored_products}} USING (product_id)
LEFT JOIN {{stored_stores}} store USING (store_id)
LEFT JOIN wh_suppliers supplier USING (supplier_id)
