WITH typed AS {{typed_deliveries}}
SELECT source_customer_id, customer_id AS stored_id, * EXCLUDE (source_customer_id) FROM {{stored_customers}}
UNION ALL BY NAME
SELECT *, (SELECT greatest(0, max(customer_id)) FROM wh_customers) + row_number() OVER (ORDER BY source_customer_id) AS customer_id
FROM {{offered_customers}} ANTI JOIN wh_customers USING (source_customer_id)
