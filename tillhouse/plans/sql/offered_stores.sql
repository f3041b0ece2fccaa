SELECT DISTINCT ON (store_key)
    store_key, coalesce(store_name, '(unknown store)') AS store_name, store_location AS location_line,
    store_phone AS phone, store_email AS email,
    if(store_country IS NULL, NULL, store_city) AS city_name,
    if(store_country IS NULL OR store_city IS NULL, NULL, coalesce(store_state, '')) AS state_province,
    if(store_city IS NULL, NULL, store_country) AS country_name
FROM typed
ORDER BY store_key, row_id
