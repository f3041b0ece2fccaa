WITH typed AS {{typed_staging}}
SELECT row_number() OVER (ORDER BY store_key) AS store_id, * FROM {{offered_stores}}
