WITH described AS (
    SELECT entity, source_id, row_id, 'sale_' || entity || '_id' AS id_field,
        list(value ORDER BY column_name) AS attributes
    FROM {{entity_cells}}
    GROUP BY ALL
)
SELECT entity, source_id, count(*) AS row_count, count(DISTINCT raw_value) AS spellings,
    count(DISTINCT attributes) AS variants, min(described.row_id) AS first_row_id
FROM described JOIN {{raw_cells}} ids ON ids.row_id = described.row_id AND column_name = id_field
GROUP BY entity, source_id
