-- Raw rows dated 2008-01-01 to 2009-01-01, both included, numbered in (date, file_name, id) order.
SELECT id, date, open, high, low, close, adj_close, volume, file_name,
       row_number() OVER (ORDER BY date, file_name COLLATE "C", id) AS position
FROM stock_bars_raw
WHERE date BETWEEN DATE '2008-01-01' AND DATE '2009-01-01'
