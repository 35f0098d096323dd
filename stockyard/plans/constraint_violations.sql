-- Raw-table insight rows the keyed result table would refuse, one row per broken rule.
WITH i AS (
WITH b AS (
  SELECT file_name AS stock_symbol, CAST(year(date) AS INTEGER) AS year, date, id AS row_id,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
         CAST(volume AS DOUBLE) AS volume
  FROM stock_bars_raw
), g AS (
  SELECT stock_symbol, year,
         CASE WHEN count(close) = count(TRY_CAST(close AS DECIMAL(28,10))) THEN CAST(sum(TRY_CAST(close AS DECIMAL(28,10))) AS DOUBLE) / count(close) ELSE avg(close) END AS annual_avg_price, stddev_samp(close) AS annual_volatility,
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
       coalesce(CAST(TRY_CAST(annual_max_price AS DECIMAL(28,10)) - TRY_CAST(annual_min_price AS DECIMAL(28,10)) AS DOUBLE), annual_max_price - annual_min_price) AS price_range, avg_volume, days_price_up, days_price_down,
       CASE WHEN first_close <> 0 THEN coalesce(CAST(TRY_CAST(last_close AS DECIMAL(28,10)) - TRY_CAST(first_close AS DECIMAL(28,10)) AS DOUBLE), last_close - first_close) / first_close END AS annual_cumulative_return,
       coalesce(CAST(TRY_CAST(last_close AS DECIMAL(28,10)) - TRY_CAST(first_close AS DECIMAL(28,10)) AS DOUBLE), last_close - first_close) AS annual_end_performance, last_traded_date
FROM g

), r AS (
  SELECT *,
         round(TRY_CAST(printf('%.15g', annual_avg_price) AS DECIMAL(38,18)), 4) AS r_annual_avg_price,
         round(TRY_CAST(printf('%.15g', annual_volatility) AS DECIMAL(38,18)), 6) AS r_annual_volatility,
         round(TRY_CAST(printf('%.15g', annual_max_price) AS DECIMAL(38,18)), 4) AS r_annual_max_price,
         round(TRY_CAST(printf('%.15g', annual_min_price) AS DECIMAL(38,18)), 4) AS r_annual_min_price,
         round(TRY_CAST(printf('%.15g', price_range) AS DECIMAL(38,18)), 4) AS r_price_range,
         round(TRY_CAST(printf('%.15g', annual_cumulative_return) AS DECIMAL(38,18)), 6) AS r_annual_cumulative_return,
         round(TRY_CAST(printf('%.15g', annual_end_performance) AS DECIMAL(38,18)), 6) AS r_annual_end_performance
  FROM i
), v AS (
  SELECT *, list_filter([
           CASE WHEN length(stock_symbol) > 10 THEN 'symbol_too_long' END,
           CASE WHEN annual_avg_price IS NOT NULL AND NOT (lower(CAST(annual_avg_price AS VARCHAR)) LIKE '%nan') AND (r_annual_avg_price IS NULL OR abs(r_annual_avg_price) >= 1000000) THEN 'overflow:annual_avg_price' END,
           CASE WHEN annual_volatility IS NOT NULL AND NOT (lower(CAST(annual_volatility AS VARCHAR)) LIKE '%nan') AND (r_annual_volatility IS NULL OR abs(r_annual_volatility) >= 10000) THEN 'overflow:annual_volatility' END,
           CASE WHEN annual_max_price IS NOT NULL AND NOT (lower(CAST(annual_max_price AS VARCHAR)) LIKE '%nan') AND (r_annual_max_price IS NULL OR abs(r_annual_max_price) >= 1000000) THEN 'overflow:annual_max_price' END,
           CASE WHEN annual_min_price IS NOT NULL AND NOT (lower(CAST(annual_min_price AS VARCHAR)) LIKE '%nan') AND (r_annual_min_price IS NULL OR abs(r_annual_min_price) >= 1000000) THEN 'overflow:annual_min_price' END,
           CASE WHEN price_range IS NOT NULL AND NOT (lower(CAST(price_range AS VARCHAR)) LIKE '%nan') AND (r_price_range IS NULL OR abs(r_price_range) >= 1000000) THEN 'overflow:price_range' END,
           CASE WHEN annual_cumulative_return IS NOT NULL AND NOT (lower(CAST(annual_cumulative_return AS VARCHAR)) LIKE '%nan') AND (r_annual_cumulative_return IS NULL OR abs(r_annual_cumulative_return) >= 10000) THEN 'overflow:annual_cumulative_return' END,
           CASE WHEN annual_end_performance IS NOT NULL AND NOT (lower(CAST(annual_end_performance AS VARCHAR)) LIKE '%nan') AND (r_annual_end_performance IS NULL OR abs(r_annual_end_performance) >= 10000) THEN 'overflow:annual_end_performance' END
         ], lambda x: x IS NOT NULL) AS violations
  FROM r
)
SELECT stock_symbol, year, unnest(violations) AS rule
FROM v
