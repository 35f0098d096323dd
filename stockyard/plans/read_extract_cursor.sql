-- The extract cursor: the date of the row with the largest id.
SELECT arg_max(date, id) AS cursor_date FROM extract_cursor
