WITH typed AS {{typed_staging}}
SELECT row_number() OVER (ORDER BY source_customer_id) AS customer_id, * FROM {{offered_customers}}
