SELECT DISTINCT ON (row_id) row_id, column_name, raw_value, if(value IS NULL, 'missing', 'unreadable') AS reason,
    (count(*) OVER (PARTITION BY row_id))::INTEGER AS failed_fields
FROM {{unread_cells}}
WHERE starts_with(column_name, 'sale_')
ORDER BY row_id, list_position(
    ['sale_date', 'sale_customer_id', 'sale_seller_id', 'sale_product_id', 'sale_quantity', 'sale_total_price'],
    column_name
)
