-- Every raw bar once, in the yearly output of its date.
SELECT CAST(year(date) AS INTEGER) AS year, date, open, high, low, close, adj_close, volume, file_name AS stock_symbol
FROM stock_bars_raw
