SELECT city_id, city_name, state_province, label AS country_name
FROM wh_cities LEFT JOIN wh_lookups ON member_id = country_id AND lookup_name = 'country'
