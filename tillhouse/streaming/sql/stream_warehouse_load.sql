WITH typed AS {{typed_deliveries}}
FROM {{offered_sales}}
