WITH links(table_name, from_id, column_name, missing_id) AS (
    SELECT 'wh_cities', city_id, 'country_id', country_id FROM wh_cities
    UNION ALL
    SELECT 'wh_stores', store_id, 'city_id', city_id FROM wh_stores
    UNION ALL
    SELECT 'wh_customers', customer_id, link, id FROM wh_customers UNPIVOT (id FOR link IN (pet_type_id, pet_breed_id))
    UNION ALL
    SELECT 'wh_products', product_id, link, id
    FROM wh_products UNPIVOT (id FOR link IN (category_id, brand_id, material_id, size_id, color_id, pet_segment_id))
    UNION ALL
    SELECT 'wh_sales', sales_fact_id, link, id
    FROM wh_sales UNPIVOT (id FOR link IN (date_id, customer_id, seller_id, product_id, store_id, supplier_id))
), parents(column_name, missing_id) AS (
    SELECT lookup_name || '_id', member_id FROM wh_lookups
    WHERE lookup_name NOT IN ('city', 'date', 'customer', 'seller', 'product', 'store', 'supplier')
    UNION ALL SELECT 'city_id', city_id FROM wh_cities
    UNION ALL SELECT 'date_id', date_id FROM wh_dates
    UNION ALL SELECT 'customer_id', customer_id FROM wh_customers
    UNION ALL SELECT 'seller_id', seller_id FROM wh_sellers
    UNION ALL SELECT 'product_id', product_id FROM wh_products
    UNION ALL SELECT 'store_id', store_id FROM wh_stores
    UNION ALL SELECT 'supplier_id', supplier_id FROM wh_suppliers
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(from_id) AS first_id
FROM links ANTI JOIN parents USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
