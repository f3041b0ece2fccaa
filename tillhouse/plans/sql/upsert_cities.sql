WITH typed AS {{typed_deliveries}}, stored AS {{stored_cities}}
SELECT city_name, state_province, country_name, city_id AS stored_id, city_id FROM stored
UNION ALL BY NAME
SELECT * EXCLUDE (batch_id), (SELECT greatest(0, max(city_id)) FROM wh_cities)
    + row_number() OVER (ORDER BY city_name, state_province, country_name) AS city_id
FROM {{offered_cities}} ANTI JOIN stored USING (city_name, state_province, country_name)
