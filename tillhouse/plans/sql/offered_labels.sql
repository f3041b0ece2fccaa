-- The distinct labels in the rows of `typed`, and the default members.
SELECT lookup_name, label FROM {{label_occurrences}}
UNION
SELECT unnest(['category', 'brand', 'material', 'size', 'color', 'pet_segment']), 'Unknown'
