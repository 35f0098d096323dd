-- The history rows as read back from the CSV copy: unchanged.
SELECT row_id, date, open, high, low, close, adj_close, volume, stock_symbol FROM bar_history
