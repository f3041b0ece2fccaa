WITH members AS (
    SELECT lookup_name || '_id' AS column_name, member_id AS missing_id FROM wh_lookups
    UNION ALL
    SELECT 'city_id', city_id FROM wh_cities
    WHERE country_id IS NULL OR country_id IN (SELECT member_id FROM wh_lookups WHERE lookup_name = 'country')
    UNION ALL SELECT 'date_id', date_id FROM wh_dates
    UNION ALL SELECT 'customer_id', customer_id FROM wh_customers
    UNION ALL SELECT 'seller_id', seller_id FROM wh_sellers
    UNION ALL SELECT 'product_id', product_id FROM wh_products
    UNION ALL SELECT 'store_id', store_id FROM wh_stores
    UNION ALL SELECT 'supplier_id', supplier_id FROM wh_suppliers
), named(table_name, stored_id, column_name, missing_id, action) AS (
    SELECT 'wh_cities', city_id, 'country_id', country_id, 'set_aside' FROM wh_cities
    UNION ALL SELECT 'wh_stores', store_id, 'city_id', city_id, 'cleared' FROM wh_stores
    UNION ALL
    SELECT 'wh_customers', customer_id, name, id, 'cleared'
    FROM wh_customers UNPIVOT (id FOR name IN (pet_type_id, pet_breed_id))
    UNION ALL
    SELECT 'wh_products', product_id, name, id, 'defaulted'
    FROM wh_products UNPIVOT (id FOR name IN (category_id, brand_id, material_id, size_id, color_id, pet_segment_id))
    UNION ALL
    SELECT 'wh_sales', sales_fact_id, name, id, 'set_aside'
    FROM wh_sales UNPIVOT (id FOR name IN (date_id, customer_id, seller_id, product_id, store_id, supplier_id))
)
SELECT table_name, stored_id, column_name, missing_id, count(*) AS row_count, action,
    (SELECT min(member_id) FROM wh_lookups
     WHERE action = 'defaulted' AND label = 'Unknown' AND lookup_name || '_id' = column_name) AS default_id
FROM named ANTI JOIN members USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY table_name, stored_id, column_name, missing_id, action
