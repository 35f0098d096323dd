-- One bar per (file_name, date) of the raw table: the row with the smallest id.
SELECT file_name AS stock_symbol, date,
       arg_min_null(open, id) AS open, arg_min_null(high, id) AS high, arg_min_null(low, id) AS low,
       arg_min_null(close, id) AS close, arg_min_null(adj_close, id) AS adj_close, arg_min_null(volume, id) AS volume,
       CAST(year(date) AS INTEGER) AS year, min(id) AS source_id
FROM stock_bars_raw
GROUP BY file_name, date
