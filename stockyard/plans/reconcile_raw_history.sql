-- Symbol-dates that the raw table and the history do not share, or share without an equal row.
WITH r AS (SELECT file_name AS stock_symbol, date, open, high, low, close, adj_close, volume FROM stock_bars_raw),
h AS (SELECT stock_symbol, date, open, high, low, close, adj_close, volume FROM bar_history),
same AS (SELECT DISTINCT stock_symbol, date FROM (SELECT * FROM r INTERSECT SELECT * FROM h)),
n AS (
  SELECT stock_symbol, date, coalesce(a.n, 0) AS raw_rows, coalesce(b.n, 0) AS history_rows
  FROM (SELECT stock_symbol, date, count(*) AS n FROM r GROUP BY ALL) a
  FULL JOIN (SELECT stock_symbol, date, count(*) AS n FROM h GROUP BY ALL) b USING (stock_symbol, date)
)
SELECT stock_symbol, date,
       CASE WHEN history_rows = 0 THEN 'not_in_history' WHEN raw_rows = 0 THEN 'not_in_raw' ELSE 'values_differ' END AS status,
       raw_rows, history_rows
FROM n ANTI JOIN same USING (stock_symbol, date)
