WITH typed AS {{typed_staging}}
SELECT row_number() OVER (ORDER BY city_name, state_province, country_name) AS city_id, * EXCLUDE (batch_id)
FROM {{offered_cities}}
