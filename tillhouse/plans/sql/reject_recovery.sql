WITH proposals AS (
    SELECT row_id, column_name, raw_value, CASE
        WHEN column_name = 'sale_date' THEN if(
            value SIMILAR TO '\d{4}-\d\d-\d\d' AND year(try_cast(value AS DATE)) > 0,
            concat_ws('/', value[6:7], value[9:10], value[1:4]), NULL
        )
        WHEN column_name = 'sale_total_price' THEN if(
            value SIMILAR TO '\$?[+-]?(\d+(\.\d+)?|\d{1,3}(,\d{3})+\.\d+)', translate(value, '$,', ''), NULL
        )
        WHEN value SIMILAR TO '#?[+-]?\d+(\.0+| pc| pcs)?' THEN regexp_extract(value, '[+-]?\d+')
    END AS corrected_value
    FROM {{unread_cells}}
    WHERE starts_with(column_name, 'sale_')
)
FROM proposals
QUALIFY bool_and(CASE column_name
    WHEN 'sale_date' THEN corrected_value IS NOT NULL
    WHEN 'sale_total_price' THEN try_cast(corrected_value AS DECIMAL(14, 2)) IS NOT NULL
    WHEN 'sale_quantity' THEN try_cast(corrected_value AS INTEGER) IS NOT NULL
    ELSE try_cast(corrected_value AS BIGINT) IS NOT NULL
END) OVER (PARTITION BY row_id)
