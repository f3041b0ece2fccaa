WITH typed AS {{typed_staging}},
labels AS (
    SELECT lookup_name, label, count(*) AS occurrences,
        regexp_replace(lower(nfc_normalize(label)), '[ \t\x{a0}]', '', 'g') AS folded
    FROM {{label_occurrences}}
    GROUP BY lookup_name, label
)
SELECT lookup_name, label, occurrences,
    first_value(label) OVER (PARTITION BY lookup_name, folded ORDER BY occurrences DESC, label) AS preferred_label
FROM labels
QUALIFY count(*) OVER (PARTITION BY lookup_name, folded) > 1
