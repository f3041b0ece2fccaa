WITH RECURSIVE addresses AS (
    SELECT DISTINCT sale_customer_id AS id, lower(customer_email) AS email
    FROM {{typed_staging}}
    WHERE sale_customer_id IS NOT NULL
), reached(id, other) AS (
    SELECT id, id FROM addresses
    UNION
    SELECT reached.id, next.id
    FROM reached JOIN addresses AS here ON here.id = other JOIN addresses AS next USING (email)
)
SELECT id AS source_customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
