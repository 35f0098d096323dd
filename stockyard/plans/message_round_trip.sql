-- Raw bars as they come back from a message: the stored values, file_name as the symbol.
SELECT id, date, open, high, low, close, adj_close, volume, file_name AS stock_symbol FROM stock_bars_raw
