WITH typed AS {{typed_staging}}
FROM {{offered_dates}}
