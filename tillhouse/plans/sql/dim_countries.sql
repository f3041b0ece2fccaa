WITH typed AS {{typed_staging}}
SELECT row_number() OVER (ORDER BY label) AS country_id, label AS country_name
FROM {{offered_labels}}
WHERE lookup_name = 'country'
