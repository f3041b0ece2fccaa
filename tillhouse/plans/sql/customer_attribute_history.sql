WITH marked AS (
    SELECT sale_customer_id AS source_customer_id, row_id, customer_email AS email,
        customer_postal_code AS postal_code, customer_country AS country_name,
        [email, postal_code, country_name] IS DISTINCT FROM
            lag([email, postal_code, country_name]) OVER (PARTITION BY sale_customer_id ORDER BY row_id) AS changed
    FROM {{typed_staging}}
    WHERE sale_customer_id IS NOT NULL
), versioned AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY source_customer_id ORDER BY row_id) AS version
    FROM marked
)
SELECT source_customer_id, version, email, postal_code, country_name, count(*) AS row_count,
    min(row_id) AS from_row_id,
    lead(min(row_id)) OVER (PARTITION BY source_customer_id ORDER BY version) AS to_row_id
FROM versioned
GROUP BY source_customer_id, version, email, postal_code, country_name
