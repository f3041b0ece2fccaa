SELECT
    concat_ws(',', if(grouping(category) = 0, 'category', NULL), if(grouping(brand) = 0, 'brand', NULL),
        if(grouping(material) = 0, 'material', NULL), if(grouping(pet_segment) = 0, 'pet_segment', NULL)
    ) AS grouped_by,
    category, brand, material, pet_segment, count(*) AS sale_rows, sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DECIMAL(24, 2) AS revenue
FROM wh_sales LEFT JOIN {{stored_products}} USING (product_id)
GROUP BY CUBE (category, brand, material, pet_segment)
