-- Each table with its mended values and its kept_id. The id -1000 stands for a default member.
WITH lookups AS (
    SELECT *, min(if(label IS NULL, NULL, member_id)) OVER (PARTITION BY lookup_name, label) AS kept_id FROM wh_lookups
), cities AS (
    SELECT *, min(if(city_name IS NULL OR country_id IS NULL, NULL, city_id))
        OVER (PARTITION BY city_name, state_province, country_id) AS kept_id
    FROM (
        SELECT city_id, city_name, coalesce(state_province, '') AS state_province,
            (SELECT kept_id FROM lookups WHERE member_id = country_id AND lookup_name = 'country') AS country_id
        FROM wh_cities
    )
), dates AS (
    SELECT date_id, full_date, coalesce(year, year(full_date)) AS year, coalesce(quarter, quarter(full_date)) AS quarter,
        coalesce(month, month(full_date)) AS month, coalesce(day_of_month, day(full_date)) AS day_of_month,
        min(if(full_date IS NULL, NULL, date_id)) OVER (PARTITION BY full_date) AS kept_id
    FROM wh_dates
), customers AS (
    SELECT * REPLACE (
        (SELECT kept_id FROM lookups WHERE member_id = pet_type_id AND lookup_name = 'pet_type') AS pet_type_id,
        (SELECT kept_id FROM lookups WHERE member_id = pet_breed_id AND lookup_name = 'pet_breed') AS pet_breed_id
    ), min(if(source_customer_id IS NULL, NULL, customer_id)) OVER (PARTITION BY source_customer_id) AS kept_id
    FROM wh_customers
), sellers AS (
    SELECT *, min(if(source_seller_id IS NULL, NULL, seller_id)) OVER (PARTITION BY source_seller_id) AS kept_id
    FROM wh_sellers
), products AS (
    SELECT * REPLACE (
        coalesce(product_name, 'Unknown product') AS product_name,
        coalesce((SELECT kept_id FROM lookups WHERE member_id = category_id AND lookup_name = 'category'), -1000) AS category_id,
        coalesce((SELECT kept_id FROM lookups WHERE member_id = brand_id AND lookup_name = 'brand'), -1000) AS brand_id,
        coalesce((SELECT kept_id FROM lookups WHERE member_id = material_id AND lookup_name = 'material'), -1000) AS material_id,
        coalesce((SELECT kept_id FROM lookups WHERE member_id = size_id AND lookup_name = 'size'), -1000) AS size_id,
        coalesce((SELECT kept_id FROM lookups WHERE member_id = color_id AND lookup_name = 'color'), -1000) AS color_id,
        coalesce((SELECT kept_id FROM lookups WHERE member_id = pet_segment_id AND lookup_name = 'pet_segment'), -1000) AS pet_segment_id
    ), min(if(source_product_id IS NULL, NULL, product_id)) OVER (PARTITION BY source_product_id) AS kept_id
    FROM wh_products
), stores AS (
    SELECT * REPLACE (
        coalesce(store_name, '(unknown store)') AS store_name,
        (SELECT kept_id FROM cities WHERE city_id = wh_stores.city_id) AS city_id
    ), min(if(store_key IS NULL, NULL, store_id)) OVER (PARTITION BY store_key) AS kept_id
    FROM wh_stores
), suppliers AS (
    SELECT * REPLACE (coalesce(supplier_name, '(unnamed supplier)') AS supplier_name),
        min(if(supplier_key IS NULL, NULL, supplier_id)) OVER (PARTITION BY supplier_key) AS kept_id
    FROM wh_suppliers
), sales AS (
    SELECT * EXCLUDE (complete),
        min(if(complete, sales_fact_id, NULL)) OVER (PARTITION BY source_row_id, complete) AS kept_id
    FROM (
        SELECT *, list_count([*COLUMNS(* EXCLUDE (unit_price))]) = 10 AS complete
        FROM (SELECT DISTINCT * REPLACE (
            (SELECT kept_id FROM dates WHERE date_id = wh_sales.date_id) AS date_id,
            (SELECT kept_id FROM customers WHERE customer_id = wh_sales.customer_id) AS customer_id,
            (SELECT kept_id FROM sellers WHERE seller_id = wh_sales.seller_id) AS seller_id,
            (SELECT kept_id FROM products WHERE product_id = wh_sales.product_id) AS product_id,
            (SELECT kept_id FROM stores WHERE store_id = wh_sales.store_id) AS store_id,
            (SELECT kept_id FROM suppliers WHERE supplier_id = wh_sales.supplier_id) AS supplier_id
        ) FROM wh_sales)
    )
), compared(table_name, stored_id, kept_id, was, now) AS (
    SELECT 'wh_lookups', member_id, kept_id, to_json(was), to_json(now)
    FROM wh_lookups was JOIN lookups now USING (member_id)
    UNION ALL
    SELECT 'wh_cities', city_id, kept_id, to_json(was), to_json(now)
    FROM wh_cities was JOIN cities now USING (city_id)
    UNION ALL
    SELECT 'wh_dates', date_id, kept_id, to_json(was), to_json(now)
    FROM wh_dates was JOIN dates now USING (date_id)
    UNION ALL
    SELECT 'wh_customers', customer_id, kept_id, to_json(was), to_json(now)
    FROM wh_customers was JOIN customers now USING (customer_id)
    UNION ALL
    SELECT 'wh_sellers', seller_id, kept_id, to_json(was), to_json(now)
    FROM wh_sellers was JOIN sellers now USING (seller_id)
    UNION ALL
    SELECT 'wh_products', product_id, kept_id, to_json(was), to_json(now)
    FROM wh_products was JOIN products now USING (product_id)
    UNION ALL
    SELECT 'wh_stores', store_id, kept_id, to_json(was), to_json(now)
    FROM wh_stores was JOIN stores now USING (store_id)
    UNION ALL
    SELECT 'wh_suppliers', supplier_id, kept_id, to_json(was), to_json(now)
    FROM wh_suppliers was JOIN suppliers now USING (supplier_id)
    UNION ALL
    SELECT 'wh_sales', sales_fact_id, kept_id, to_json(was), to_json(now)
    FROM wh_sales was JOIN sales now USING (sales_fact_id)
), changed AS (
    SELECT *, array_to_string(
        [name FOR name IN json_keys(was) IF (was ->> name) IS DISTINCT FROM (now ->> name)], ','
    ) AS changes
    FROM compared
)
SELECT DISTINCT table_name, stored_id,
    CASE WHEN kept_id IS NULL THEN 'set_aside' WHEN kept_id != stored_id THEN 'merged'
         WHEN changes != '' THEN 'mended' ELSE 'unchanged' END AS outcome,
    kept_id, if(outcome = 'mended', changes, NULL) AS changed_columns
FROM changed
