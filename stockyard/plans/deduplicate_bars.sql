-- Distinct history rows (row_id ignored) with the number of copies of each.
SELECT stock_symbol, date, open, high, low, close, adj_close, volume, count(*) AS copies
FROM bar_history
GROUP BY stock_symbol, date, open, high, low, close, adj_close, volume
