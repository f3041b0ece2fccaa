WITH typed AS {{typed_staging}}
SELECT number AS sales_fact_id, sales.* FROM {{offered_sales}} sales JOIN {{sale_numbers}} ON row_id = source_row_id
