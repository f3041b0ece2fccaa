WITH attributes AS (
    SELECT total_price, category, brand, material, size, color, pet_segment, product_name, store_name, supplier_name
    FROM wh_sales
    LEFT JOIN {{stored_products}} USING (product_id)
    LEFT JOIN wh_stores USING (store_id)
    LEFT JOIN wh_suppliers USING (supplier_id)
)
SELECT attribute,
    CASE WHEN value IS NULL THEN 'unresolved'
         WHEN value = CASE attribute WHEN 'product_name' THEN 'Unknown product'
                                     WHEN 'store_name' THEN '(unknown store)'
                                     WHEN 'supplier_name' THEN '(unnamed supplier)'
                                     ELSE 'Unknown' END THEN 'default'
         ELSE 'known' END AS state,
    count(*) AS sale_rows, sum(total_price)::DECIMAL(24, 2) AS revenue,
    count(*) / (SELECT count(*) FROM wh_sales) AS row_share
FROM attributes UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (total_price))))
GROUP BY 1, 2
