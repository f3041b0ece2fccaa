WITH typed AS {{typed_staging}}
SELECT row_number() OVER (ORDER BY supplier_key) AS supplier_id, * FROM {{offered_suppliers}}
