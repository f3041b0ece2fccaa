SELECT row_id AS source_row_id, date_id, sale_customer_id AS source_customer_id,
    sale_seller_id AS source_seller_id, sale_product_id AS source_product_id, store_key, supplier_key,
    sale_quantity AS quantity, sale_total_price AS total_price, product_price AS unit_price
FROM typed
WHERE loadable
