-- The rows of `staged`, cleaned and typed, with their keys. Other columns pass through.
WITH keyed AS (
    SELECT *,
        md5(concat_ws(chr(30), trim(store_name, ' '), trim(store_location, ' '), array_to_string(
            [coalesce(trim(part, ' '), '')
             FOR part IN [store_city, store_state, store_country, store_phone, store_email]], chr(30)
        ))) AS store_key,
        md5(array_to_string(
            [coalesce(trim(part, ' '), '')
             FOR part IN [supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
                          supplier_city, supplier_country]], chr(30)
        )) AS supplier_key
    FROM staged
), trimmed AS (
    SELECT row_id, batch_id, nullif(trim(COLUMNS(* EXCLUDE (row_id, batch_id)), ' '), '') FROM keyed
), converted AS (
    SELECT
        * EXCLUDE (sale_customer_id, sale_seller_id, sale_product_id, customer_age, sale_quantity,
                   product_reviews, product_price, sale_total_price, product_weight, product_rating,
                   sale_date, product_release_date, product_expiry_date),
        try_cast(regexp_extract(COLUMNS('^sale_.*_id$'), '^[+-]?[0-9]+$') AS BIGINT),
        try_cast(regexp_extract(COLUMNS('customer_age|sale_quantity|reviews'), '^[+-]?[0-9]+$') AS INTEGER),
        try_cast(regexp_extract(COLUMNS('_price$'), '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(14, 2)),
        try_cast(regexp_extract(COLUMNS('_weight$'), '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 3)),
        try_cast(regexp_extract(COLUMNS('_rating$'), '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(4, 2)),
        try_cast(regexp_replace(
            regexp_extract(replace(COLUMNS('_date$'), '/0000', '/none'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'),
            '(.*)/(.*)/(.*)', '\3-\1-\2'
        ) AS DATE)
    FROM trimmed
)
SELECT *,
    sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL
        AND sale_product_id IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL AS loadable,
    year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS date_id
FROM converted
