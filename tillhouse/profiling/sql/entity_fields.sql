SELECT column_name, if(column_name = 'pet_category', 'product', split_part(column_name, '_', 1)) AS entity
FROM {{field_names}}
WHERE entity IN ('customer', 'seller', 'product') AND column_name NOT IN ('product_price', 'product_quantity')
