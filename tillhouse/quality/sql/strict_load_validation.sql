SELECT row_id, column_name,
    CASE WHEN value IS NOT NULL THEN 'unreadable'
         WHEN column_name IN ('sale_quantity', 'sale_total_price') THEN 'missing'
         WHEN ends_with(column_name, '_id') AND raw_value IS NOT NULL THEN 'blank_key' END AS problem,
    raw_value
FROM {{unread_cells}}
WHERE problem IS NOT NULL
