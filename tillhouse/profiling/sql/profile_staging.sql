SELECT column_name, count(row_id) AS row_count, count(row_id) - count(raw_value) AS null_rows,
    count(raw_value) - count(value) AS blank_rows, count(*) FILTER (value != raw_value) AS padded_rows,
    count(DISTINCT value) AS distinct_values,
    min(length(raw_value))::INTEGER AS min_length, max(length(raw_value))::INTEGER AS max_length
FROM {{field_names}} LEFT JOIN {{raw_cells}} USING (column_name)
GROUP BY column_name
