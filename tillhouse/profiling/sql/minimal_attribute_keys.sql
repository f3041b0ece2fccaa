-- Tries all 127 sets of each entity's seven fields; bit i of a mask stands for field i + 1.
WITH descriptions AS (
    SELECT entity, parts, count(*) AS seen
    FROM (
        SELECT unnest(['store', 'supplier']) AS entity, unnest([
            [store_name, store_location, store_city, store_state, store_country, store_phone, store_email],
            [supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city,
             supplier_country]
        ]) AS parts
        FROM {{typed_staging}}
    )
    GROUP BY ALL
), sets AS (
    SELECT mask, [place FOR place IN range(1, 8) IF (mask >> (place - 1)) % 2 = 1] AS places
    FROM range(1, 128) AS masks(mask)
), keys AS (
    SELECT entity, mask, places, sum(commonest)::BIGINT AS explained_rows, count(*) AS combinations
    FROM (
        SELECT entity, mask, places, max(seen) AS commonest
        FROM descriptions, sets
        GROUP BY entity, mask, places, list_select(parts, places)
    )
    GROUP BY ALL
    HAVING explained_rows >= 0.95 * (SELECT count(*) FROM feed_rows)
), names(entity, names) AS (
    VALUES ('store', ['name', 'location', 'city', 'state', 'country', 'phone', 'email']),
        ('supplier', ['name', 'contact', 'email', 'phone', 'address', 'city', 'country'])
)
SELECT entity, array_to_string([entity || '_' || names[place] FOR place IN places], ',') AS field_set,
    explained_rows, combinations
FROM keys JOIN names USING (entity)
WHERE NOT EXISTS (
    FROM keys AS part WHERE part.entity = keys.entity AND part.mask != keys.mask AND part.mask & keys.mask = part.mask
)
