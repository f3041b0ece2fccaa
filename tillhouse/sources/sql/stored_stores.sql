SELECT * EXCLUDE (city_id) FROM wh_stores LEFT JOIN {{stored_cities}} USING (city_id)
