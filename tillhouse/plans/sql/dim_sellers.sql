WITH typed AS {{typed_staging}}
SELECT row_number() OVER (ORDER BY source_seller_id) AS seller_id, * FROM {{offered_sellers}}
