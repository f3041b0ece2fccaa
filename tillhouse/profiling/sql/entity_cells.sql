-- The cells that describe a customer, seller or product, with that entity's readable id in the row.
SELECT entity, source_id, row_id, column_name, value
FROM {{raw_cells}}
JOIN {{entity_fields}} USING (column_name)
JOIN (
    SELECT row_id, unnest(['customer', 'seller', 'product']) AS entity,
        unnest([sale_customer_id, sale_seller_id, sale_product_id]) AS source_id
    FROM {{typed_staging}}
) USING (row_id, entity)
WHERE source_id IS NOT NULL
