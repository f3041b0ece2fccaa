WITH customers AS (FROM wh_customers SEMI JOIN wh_sales USING (customer_id)),
products AS (FROM wh_products SEMI JOIN wh_sales USING (product_id)),
stores AS (FROM wh_stores SEMI JOIN wh_sales USING (store_id)),
labels(link, id) AS (
    SELECT 'country_id', country_id FROM wh_cities SEMI JOIN stores USING (city_id)
    UNION ALL
    SELECT link, id FROM customers UNPIVOT (id FOR link IN (pet_type_id, pet_breed_id))
    UNION ALL
    SELECT link, id
    FROM products UNPIVOT (id FOR link IN (category_id, brand_id, material_id, size_id, color_id, pet_segment_id))
)
SELECT 'wh_lookups' AS table_name, member_id
FROM wh_lookups ANTI JOIN labels ON link = lookup_name || '_id' AND id = member_id
UNION ALL SELECT 'wh_cities', city_id FROM wh_cities ANTI JOIN stores USING (city_id)
UNION ALL SELECT 'wh_dates', date_id FROM wh_dates ANTI JOIN wh_sales USING (date_id)
UNION ALL SELECT 'wh_customers', customer_id FROM wh_customers ANTI JOIN wh_sales USING (customer_id)
UNION ALL SELECT 'wh_sellers', seller_id FROM wh_sellers ANTI JOIN wh_sales USING (seller_id)
UNION ALL SELECT 'wh_products', product_id FROM wh_products ANTI JOIN wh_sales USING (product_id)
UNION ALL SELECT 'wh_stores', store_id FROM wh_stores ANTI JOIN wh_sales USING (store_id)
UNION ALL SELECT 'wh_suppliers', supplier_id FROM wh_suppliers ANTI JOIN wh_sales USING (supplier_id)
