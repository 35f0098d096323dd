-- Annual insights per symbol and calendar year of the bar history.
WITH b AS (
  SELECT stock_symbol, CAST(year(date) AS INTEGER) AS year, date, row_id,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
         CAST(volume AS DOUBLE) AS volume
  FROM bar_history
), g AS (
  SELECT stock_symbol, year,
         avg(close) AS annual_avg_price, stddev_samp(close) AS annual_volatility,
         max(close) AS annual_max_price, min(close) AS annual_min_price,
         avg(volume) AS avg_volume,
         CAST(count_if(close > open) AS INTEGER) AS days_price_up,
         CAST(count_if(close < open) AS INTEGER) AS days_price_down,
         arg_min_null(close, (date, row_id)) AS first_close,
         arg_max_null(close, (date, row_id)) AS last_close,
         max(date) AS last_traded_date
  FROM b GROUP BY stock_symbol, year
)
SELECT stock_symbol, year, annual_avg_price, annual_volatility, annual_max_price, annual_min_price,
       annual_max_price - annual_min_price AS price_range, avg_volume, days_price_up, days_price_down,
       CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close END AS annual_cumulative_return,
       last_close - first_close AS annual_end_performance, last_traded_date
FROM g
