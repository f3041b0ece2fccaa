WITH counts AS (
    SELECT 'wh_lookups' AS table_name, count(*) AS row_count,
        coalesce(list(if(COLUMNS('label') IS NULL, member_id, NULL)), [])
    FROM wh_lookups
    UNION ALL BY NAME
    SELECT 'wh_cities' AS table_name, count(*) AS row_count,
        coalesce(list(if(COLUMNS(* EXCLUDE (city_id)) IS NULL, city_id, NULL)), [])
    FROM wh_cities
    UNION ALL BY NAME
    SELECT 'wh_dates' AS table_name, count(*) AS row_count,
        coalesce(list(if(COLUMNS(* EXCLUDE (date_id)) IS NULL, date_id, NULL)), [])
    FROM wh_dates
    UNION ALL BY NAME
    SELECT 'wh_customers' AS table_name, count(*) AS row_count,
        coalesce(list(if(COLUMNS('source_customer_id') IS NULL, customer_id, NULL)), [])
    FROM wh_customers
    UNION ALL BY NAME
    SELECT 'wh_sellers' AS table_name, count(*) AS row_count,
        coalesce(list(if(COLUMNS('source_seller_id') IS NULL, seller_id, NULL)), [])
    FROM wh_sellers
    UNION ALL BY NAME
    SELECT 'wh_products' AS table_name, count(*) AS row_count,
        coalesce(
            list(if(COLUMNS('source|name|category|brand|material|size|color|segment') IS NULL, product_id, NULL)), []
        )
    FROM wh_products
    UNION ALL BY NAME
    SELECT 'wh_stores' AS table_name, count(*) AS row_count,
        coalesce(list(if(COLUMNS('store_key|store_name') IS NULL, store_id, NULL)), [])
    FROM wh_stores
    UNION ALL BY NAME
    SELECT 'wh_suppliers' AS table_name, count(*) AS row_count,
        coalesce(list(if(COLUMNS('supplier_key|supplier_name') IS NULL, supplier_id, NULL)), [])
    FROM wh_suppliers
    UNION ALL BY NAME
    SELECT 'wh_sales' AS table_name, count(*) AS row_count,
        coalesce(list(if(COLUMNS(* EXCLUDE (sales_fact_id, unit_price)) IS NULL, sales_fact_id, NULL)), [])
    FROM wh_sales
)
SELECT table_name, column_name, row_count, list_count(ids) AS null_rows, list_min(ids) AS first_id
FROM counts UNPIVOT (ids FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
