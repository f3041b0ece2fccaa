SELECT DISTINCT ON (supplier_key)
    supplier_key, coalesce(supplier_name, '(unnamed supplier)') AS supplier_name, supplier_contact AS contact,
    supplier_email AS email, supplier_phone AS phone, supplier_address AS address_line,
    supplier_city AS city_name, supplier_country AS country_name
FROM typed
ORDER BY supplier_key, row_id
