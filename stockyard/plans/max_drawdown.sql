-- Each symbol's deepest fall from an earlier peak of adj_close, and the first day back at that peak.
WITH days AS (
  SELECT stock_symbol, date, arg_max(adj_close, row_id) AS price
  FROM bar_history
  WHERE adj_close > 0 AND isfinite(adj_close) AND date IS NOT NULL AND stock_symbol IS NOT NULL
  GROUP BY stock_symbol, date
), peaks AS (
  SELECT *, max(price) OVER (PARTITION BY stock_symbol ORDER BY date) AS peak FROM days
), troughs AS (
  SELECT * FROM peaks
  QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY price / peak - 1, date) = 1
)
SELECT stock_symbol, price / peak - 1 AS max_drawdown,
       CASE WHEN price < peak THEN (SELECT max(d.date) FROM days d WHERE d.stock_symbol = t.stock_symbol AND d.date < t.date AND d.price = t.peak) END AS peak_date,
       CASE WHEN price < peak THEN date END AS trough_date,
       CASE WHEN price < peak THEN (SELECT min(d.date) FROM days d WHERE d.stock_symbol = t.stock_symbol AND d.date > t.date AND d.price >= t.peak) END AS recovery_date
FROM troughs t
