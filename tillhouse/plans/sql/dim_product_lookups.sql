WITH typed AS {{typed_staging}}
SELECT lookup_name, row_number() OVER (PARTITION BY lookup_name ORDER BY label != 'Unknown', label) AS member_id,
    label, label = 'Unknown' AS is_default
FROM {{offered_labels}}
WHERE lookup_name NOT IN ('country', 'pet_type', 'pet_breed')
