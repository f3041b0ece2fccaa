-- DuckDB counts edits in bytes, so the letters of each pair are first mapped to one-byte characters.
WITH names AS (
    SELECT supplier_country AS country_name, supplier_city AS city_name, supplier_name AS name, count(*) AS seen
    FROM {{typed_staging}}
    GROUP BY ALL
), pairs AS (
    SELECT country_name, city_name, a.name AS name_a, b.name AS name_b, a.seen AS rows_a, b.seen AS rows_b,
        array_to_string(list_distinct(regexp_extract_all(lower(a.name || b.name), '(?s).')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM names AS a JOIN names AS b USING (country_name, city_name)
    WHERE a.name < b.name
)
SELECT country_name, city_name, name_a, name_b,
    levenshtein(translate(lower(name_a), letters, bytes), translate(lower(name_b), letters, bytes))::INTEGER
        AS distance,
    rows_a, rows_b
FROM pairs
WHERE distance <= 2
