WITH held AS (
    SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS distinct_values
    FROM (SELECT DISTINCT column_name, value FROM {{raw_cells}} WHERE value IS NOT NULL)
)
SELECT own.column_name, other.column_name AS other_column, own.distinct_values, count(*) AS shared_values,
    count(*) / own.distinct_values AS containment
FROM held AS own JOIN held AS other ON own.value = other.value AND own.column_name != other.column_name
GROUP BY 1, 2, 3
