SELECT row_id, * EXCLUDE (row_id, record_no) FROM {{accepted_csv_rows}}
