WITH labels AS (
    SELECT *, min(member_id) OVER (PARTITION BY lookup_name, label) AS kept FROM wh_lookups WHERE label IS NOT NULL
), cities AS (
    SELECT city_id, city_name, state_province, coalesce(kept, country_id) AS country
    FROM wh_cities LEFT JOIN labels ON member_id = country_id AND lookup_name = 'country'
), members(table_name, member_id, merged_into) AS (
    SELECT 'wh_lookups', member_id, kept FROM labels
    UNION ALL
    SELECT 'wh_cities', city_id, min(city_id) OVER (PARTITION BY city_name, state_province, country)
    FROM cities WHERE city_name IS NOT NULL AND state_province IS NOT NULL AND country IS NOT NULL
    UNION ALL
    SELECT 'wh_dates', date_id, first_value(date_id) OVER (
        PARTITION BY full_date ORDER BY date_id != strftime(full_date, '%Y%m%d')::BIGINT, date_id
    )
    FROM wh_dates WHERE full_date IS NOT NULL
    UNION ALL
    SELECT 'wh_customers', customer_id, min(customer_id) OVER (PARTITION BY source_customer_id)
    FROM wh_customers WHERE source_customer_id IS NOT NULL
    UNION ALL
    SELECT 'wh_sellers', seller_id, min(seller_id) OVER (PARTITION BY source_seller_id)
    FROM wh_sellers WHERE source_seller_id IS NOT NULL
    UNION ALL
    SELECT 'wh_products', product_id, min(product_id) OVER (PARTITION BY source_product_id)
    FROM wh_products WHERE source_product_id IS NOT NULL
    UNION ALL
    SELECT 'wh_stores', store_id, min(store_id) OVER (PARTITION BY store_key)
    FROM wh_stores WHERE store_key IS NOT NULL
    UNION ALL
    SELECT 'wh_suppliers', supplier_id, min(supplier_id) OVER (PARTITION BY supplier_key)
    FROM wh_suppliers WHERE supplier_key IS NOT NULL
)
FROM members WHERE member_id != merged_into
