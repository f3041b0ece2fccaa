WITH members AS (
    SELECT column_name, source_id, first(value ORDER BY row_id) AS first_value,
        last(value ORDER BY row_id) FILTER (value IS NOT NULL) AS latest_value
    FROM {{entity_cells}}
    GROUP BY ALL
)
SELECT column_name, entity, count(source_id) AS members,
    count(*) FILTER (first_value IS NULL AND latest_value IS NOT NULL) AS lost,
    count(*) FILTER (first_value != latest_value) AS outdated
FROM {{entity_fields}} LEFT JOIN members USING (column_name)
GROUP BY ALL
