WITH typed AS {{typed_deliveries}}
SELECT lookup_name, label, member_id AS stored_id, member_id FROM wh_lookups
UNION ALL BY NAME
SELECT *, (SELECT greatest(0, max(member_id)) FROM wh_lookups) + row_number() OVER (
    ORDER BY lookup_name, label != 'Unknown' OR lookup_name IN ('country', 'pet_type', 'pet_breed'), label
) AS member_id
FROM {{offered_labels}} ANTI JOIN wh_lookups USING (lookup_name, label)
