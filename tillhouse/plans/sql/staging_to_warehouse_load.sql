WITH typed AS {{typed_staging}}
SELECT row_id AS source_row_id, sale_date AS full_date, customer.email AS customer_email,
    customer.pet_type AS customer_pet_type, seller.last_name AS seller_last_name, product.product_name,
    product.category AS product_category, product.brand AS product_brand, store_key,
    if(typed.store_country IS NULL, NULL, typed.store_city) AS store_city,
    if(typed.store_city IS NULL, NULL, typed.store_country) AS store_country,
    coalesce(supplier_name, '(unnamed supplier)') AS supplier_name,
    sale_quantity AS quantity, sale_total_price AS total_price, product_price AS unit_price
FROM typed
JOIN {{offered_customers}} customer ON source_customer_id = sale_customer_id
JOIN {{offered_sellers}} seller ON source_seller_id = sale_seller_id
JOIN {{offered_products}} product ON source_product_id = sale_product_id
WHERE loadable
