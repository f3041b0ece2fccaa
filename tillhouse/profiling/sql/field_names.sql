SELECT column_name FROM (DESCRIBE feed_rows) WHERE column_name != 'row_id'
