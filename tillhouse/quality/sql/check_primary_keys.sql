WITH ids(table_name, ids) AS (
    SELECT 'feed_rows', list(row_id) FROM feed_rows
    UNION ALL SELECT 'wh_lookups', list(member_id) FROM wh_lookups
    UNION ALL SELECT 'wh_cities', list(city_id) FROM wh_cities
    UNION ALL SELECT 'wh_dates', list(date_id) FROM wh_dates
    UNION ALL SELECT 'wh_customers', list(customer_id) FROM wh_customers
    UNION ALL SELECT 'wh_sellers', list(seller_id) FROM wh_sellers
    UNION ALL SELECT 'wh_products', list(product_id) FROM wh_products
    UNION ALL SELECT 'wh_stores', list(store_id) FROM wh_stores
    UNION ALL SELECT 'wh_suppliers', list(supplier_id) FROM wh_suppliers
    UNION ALL SELECT 'wh_sales', list(sales_fact_id) FROM wh_sales
), repeats AS (
    SELECT table_name, count(*) - 1 AS surplus
    FROM (SELECT table_name, unnest(ids) AS id FROM ids)
    WHERE id IS NOT NULL
    GROUP BY table_name, id
    HAVING count(*) > 1
)
SELECT table_name, coalesce(len(ids), 0) AS row_count, coalesce(len(ids) - list_count(ids), 0) AS null_keys,
    (SELECT count(*) FROM repeats WHERE table_name = checked.table_name) AS repeated_keys,
    coalesce(list_count(ids) - list_unique(ids), 0)::BIGINT AS surplus_rows,
    null_keys = 0 AND surplus_rows = 0 AS passed
FROM ids AS checked
