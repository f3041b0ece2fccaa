SELECT * EXCLUDE (category_id, brand_id, material_id, size_id, color_id, pet_segment_id),
    (SELECT label FROM wh_lookups WHERE member_id = category_id AND lookup_name = 'category') AS category,
    (SELECT label FROM wh_lookups WHERE member_id = brand_id AND lookup_name = 'brand') AS brand,
    (SELECT label FROM wh_lookups WHERE member_id = material_id AND lookup_name = 'material') AS material,
    (SELECT label FROM wh_lookups WHERE member_id = size_id AND lookup_name = 'size') AS size,
    (SELECT label FROM wh_lookups WHERE member_id = color_id AND lookup_name = 'color') AS color,
    (SELECT label FROM wh_lookups WHERE member_id = pet_segment_id AND lookup_name = 'pet_segment') AS pet_segment
FROM wh_products
