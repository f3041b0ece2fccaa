-- Every label in the rows of `typed`.
FROM (
    SELECT batch_id,
        unnest(['country', 'country', 'country', 'country', 'pet_type', 'pet_breed',
                'category', 'brand', 'material', 'size', 'color', 'pet_segment']) AS lookup_name,
        unnest([customer_country, seller_country, store_country, supplier_country, customer_pet_type,
                customer_pet_breed, product_category, product_brand, product_material, product_size,
                product_color, pet_category]) AS label
    FROM typed
)
WHERE label IS NOT NULL
