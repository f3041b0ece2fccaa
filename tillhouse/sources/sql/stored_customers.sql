SELECT * EXCLUDE (pet_type_id, pet_breed_id),
    (SELECT label FROM wh_lookups WHERE member_id = pet_type_id AND lookup_name = 'pet_type') AS pet_type,
    (SELECT label FROM wh_lookups WHERE member_id = pet_breed_id AND lookup_name = 'pet_breed') AS pet_breed
FROM wh_customers
