WITH typed AS {{typed_deliveries}}
SELECT supplier_key, supplier_id AS stored_id, * EXCLUDE (supplier_key) FROM wh_suppliers
UNION ALL BY NAME
SELECT *, (SELECT greatest(0, max(supplier_id)) FROM wh_suppliers) + row_number() OVER (ORDER BY supplier_key) AS supplier_id
FROM {{offered_suppliers}} ANTI JOIN wh_suppliers USING (supplier_key)
