WITH typed AS {{typed_deliveries}}
SELECT *, false AS is_new FROM wh_dates
UNION ALL
SELECT *, true FROM {{offered_dates}} ANTI JOIN wh_dates USING (date_id)
