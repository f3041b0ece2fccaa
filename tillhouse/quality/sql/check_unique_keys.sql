WITH members(table_name, member_id, parts) AS (
    SELECT 'wh_lookups', member_id, [lookup_name, label] FROM wh_lookups
    UNION ALL SELECT 'wh_cities', city_id, [city_name, state_province, country_id::VARCHAR] FROM wh_cities
    UNION ALL SELECT 'wh_dates', date_id, [full_date::VARCHAR] FROM wh_dates
    UNION ALL SELECT 'wh_customers', customer_id, [source_customer_id::VARCHAR] FROM wh_customers
    UNION ALL SELECT 'wh_sellers', seller_id, [source_seller_id::VARCHAR] FROM wh_sellers
    UNION ALL SELECT 'wh_products', product_id, [source_product_id::VARCHAR] FROM wh_products
    UNION ALL SELECT 'wh_stores', store_id, [store_key] FROM wh_stores
    UNION ALL SELECT 'wh_suppliers', supplier_id, [supplier_key] FROM wh_suppliers
)
SELECT table_name, member_id, min(member_id) OVER same_key AS first_id, count(*) OVER same_key AS group_size
FROM members
WHERE list_count(parts) = len(parts)
WINDOW same_key AS (PARTITION BY table_name, parts)
QUALIFY group_size > 1
