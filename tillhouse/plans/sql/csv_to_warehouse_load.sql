WITH staged AS (SELECT * EXCLUDE (file_id, record_no), 0 AS batch_id FROM {{accepted_csv_rows}}),
typed AS MATERIALIZED {{typed_rows}},
lookups(lookup_name, table_name) AS (
    VALUES ('country', 'd_countries'), ('pet_type', 'd_pet_types'), ('pet_breed', 'd_pet_breeds'),
        ('category', 'd_product_categories'), ('brand', 'd_brands'), ('material', 'd_materials'),
        ('size', 'd_sizes'), ('color', 'd_colors'), ('pet_segment', 'd_product_pet_segments')
), sizes AS (
    SELECT count(*) AS staging, count(*) FILTER (loadable) AS f_sales, count(*) FILTER (NOT loadable) AS rejects,
        count(DISTINCT sale_date) AS d_date, count(DISTINCT sale_customer_id) AS d_customers,
        count(DISTINCT sale_seller_id) AS d_sellers, count(DISTINCT sale_product_id) AS d_products,
        count(DISTINCT store_key) AS d_stores, count(DISTINCT supplier_key) AS d_suppliers,
        (SELECT count(*) FROM {{offered_cities}}) AS d_cities
    FROM typed
)
SELECT table_name, row_count,
    if(table_name = 'f_sales', (SELECT sum(sale_total_price) FROM typed WHERE loadable), NULL)::DECIMAL(24, 2)
        AS total_price
FROM sizes UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
UNION ALL
SELECT table_name, count(label), NULL
FROM lookups LEFT JOIN {{offered_labels}} USING (lookup_name)
GROUP BY table_name
