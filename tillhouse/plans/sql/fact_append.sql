WITH typed AS {{typed_deliveries}}
SELECT row_id AS source_row_id,
    number + (SELECT greatest(0, max(sales_fact_id)) FROM wh_sales) AS sales_fact_id,
    sale_date,
    (SELECT min(customer_id) FROM wh_customers WHERE source_customer_id = sale_customer_id) AS stored_customer_id,
    (SELECT min(seller_id) FROM wh_sellers WHERE source_seller_id = sale_seller_id) AS stored_seller_id,
    (SELECT min(product_id) FROM wh_products WHERE source_product_id = sale_product_id) AS stored_product_id,
    (SELECT min(store_id) FROM wh_stores WHERE store_key = typed.store_key) AS stored_store_id,
    (SELECT min(supplier_id) FROM wh_suppliers WHERE supplier_key = typed.supplier_key) AS stored_supplier_id,
    sale_quantity AS quantity, sale_total_price AS total_price, product_price AS unit_price
FROM typed JOIN {{sale_numbers}} USING (row_id) ANTI JOIN wh_sales ON source_row_id = row_id
WHERE loadable
