-- The 50-day and 200-day moving averages of every symbol's close, null until there are enough days.
WITH days AS (
  SELECT stock_symbol, date, arg_max(close, row_id) AS close
  FROM bar_history WHERE close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan')
  GROUP BY stock_symbol, date
), w AS (
  SELECT *, row_number() OVER s AS n,
         list(close) OVER (PARTITION BY stock_symbol ORDER BY date ROWS 49 PRECEDING) AS c50,
         list(close) OVER (PARTITION BY stock_symbol ORDER BY date ROWS 199 PRECEDING) AS c200
  FROM days WINDOW s AS (PARTITION BY stock_symbol ORDER BY date)
)
SELECT stock_symbol, date, close,
       CASE WHEN n >= 50 THEN list_avg(c50) END AS ma_50,
       CASE WHEN n >= 200 THEN list_avg(c200) END AS ma_200
FROM w
