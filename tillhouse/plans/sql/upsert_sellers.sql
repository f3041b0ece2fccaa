WITH typed AS {{typed_deliveries}}
SELECT source_seller_id, seller_id AS stored_id, * EXCLUDE (source_seller_id) FROM wh_sellers
UNION ALL BY NAME
SELECT *, (SELECT greatest(0, max(seller_id)) FROM wh_sellers) + row_number() OVER (ORDER BY source_seller_id) AS seller_id
FROM {{offered_sellers}} ANTI JOIN wh_sellers USING (source_seller_id)
