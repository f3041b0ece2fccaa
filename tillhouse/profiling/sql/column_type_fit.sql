WITH shapes AS (
    SELECT column_name, value, regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
        regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(value, '0000')
            AND try_strptime(value, '%m/%d/%Y') IS NOT NULL AS is_date
    FROM {{field_names}} LEFT JOIN {{raw_cells}} USING (column_name)
)
SELECT column_name, count(value) AS filled_rows,
    count(*) FILTER (is_number AND value NOT LIKE '%.%') AS integer_rows,
    count(*) FILTER (is_number) AS decimal_rows, count(*) FILTER (is_date) AS date_rows,
    max(if(is_number, length(regexp_extract(value, '[0-9]+')), NULL))::INTEGER AS max_whole_digits,
    max(if(is_number, length(split_part(value, '.', 2)), NULL))::INTEGER AS max_scale,
    CASE WHEN filled_rows = 0 THEN 'text'
         WHEN integer_rows >= 0.95 * filled_rows THEN 'integer'
         WHEN decimal_rows >= 0.95 * filled_rows THEN 'decimal'
         WHEN date_rows >= 0.95 * filled_rows THEN 'date'
         ELSE 'text' END AS suggested_type
FROM shapes
GROUP BY column_name
