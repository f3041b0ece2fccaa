-- The row ids are those of a stream that finds all files there when it starts.
FROM {{accepted_csv_rows}}
