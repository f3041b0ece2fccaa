-- The row ids are those of files that arrive in the order of their ids.
WITH loaded AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS number FROM {{strictly_accepted_rows}} WHERE bad_record IS NULL
)
SELECT file_id, record_no, number + (SELECT coalesce(max(source_row_id), 0) FROM wh_sales) AS source_row_id, sale_date,
    sale_customer_id AS source_customer_id, sale_seller_id AS source_seller_id, sale_product_id AS source_product_id,
    store_key, supplier_key,
    (SELECT min(customer_id) FROM wh_customers WHERE source_customer_id = sale_customer_id) AS stored_customer_id,
    (SELECT min(seller_id) FROM wh_sellers WHERE source_seller_id = sale_seller_id) AS stored_seller_id,
    (SELECT min(product_id) FROM wh_products WHERE source_product_id = sale_product_id) AS stored_product_id,
    (SELECT min(store_id) FROM wh_stores WHERE store_key = loaded.store_key) AS stored_store_id,
    (SELECT min(supplier_id) FROM wh_suppliers WHERE supplier_key = loaded.supplier_key) AS stored_supplier_id,
    sale_quantity AS quantity, sale_total_price AS total_price, product_price AS unit_price
FROM loaded
WHERE loadable
