WITH RECURSIVE typed AS MATERIALIZED {{typed_staging}},
contacts AS (
    SELECT DISTINCT store_key, unnest([1, 2]) AS kind, unnest([store_phone, lower(store_email)]) AS contact FROM typed
), reached(store_key, other) AS (
    SELECT store_key, store_key FROM contacts
    UNION
    SELECT reached.store_key, next.store_key
    FROM reached JOIN contacts AS here ON here.store_key = other JOIN contacts AS next USING (kind, contact)
)
SELECT store_key, min(other) AS cluster_key, count(*) AS cluster_size, any_value(seen) AS row_count
FROM reached JOIN (SELECT store_key, count(*) AS seen FROM typed GROUP BY store_key) USING (store_key)
GROUP BY store_key
