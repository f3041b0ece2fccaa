WITH cells AS MATERIALIZED (FROM {{raw_cells}} WHERE value IS NOT NULL),
pairs AS (
    SELECT column_name AS dependent, unnest(
        ['id', 'sale_customer_id', 'sale_seller_id', 'sale_product_id', 'store_email', 'supplier_email']
    ) AS determinant
    FROM {{field_names}}
), combinations AS (
    SELECT determinant, dependent, cause.value, count(*) AS seen
    FROM pairs
    JOIN cells AS cause ON cause.column_name = determinant
    JOIN cells AS effect ON effect.column_name = dependent AND effect.row_id = cause.row_id
    GROUP BY determinant, dependent, cause.value, effect.value
), causes AS (
    SELECT determinant, dependent, sum(seen) AS checked, sum(seen) - max(seen) AS violating
    FROM combinations
    GROUP BY determinant, dependent, value
)
SELECT determinant, dependent, coalesce(sum(checked), 0)::BIGINT AS checked_rows,
    coalesce(sum(violating), 0)::BIGINT AS violating_rows, 1 - sum(violating) / sum(checked) AS strength
FROM pairs LEFT JOIN causes USING (determinant, dependent)
WHERE determinant != dependent
GROUP BY ALL
