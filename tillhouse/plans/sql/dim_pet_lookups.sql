WITH typed AS {{typed_staging}}
SELECT lookup_name, row_number() OVER (PARTITION BY lookup_name ORDER BY label) AS member_id, label
FROM {{offered_labels}}
WHERE lookup_name IN ('pet_type', 'pet_breed')
