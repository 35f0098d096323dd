-- Annual insights over the lineitem stand-in bars.
WITH bars AS (
WITH d AS (
  SELECT l_suppkey, CAST(l_shipdate AS DATE) AS date,
         CAST(floor(min(l_extendedprice) / 100) AS BIGINT) + 800 AS o,
         CAST(floor(max(l_extendedprice) / 100) AS BIGINT) + 790
           + CAST(sum(l_quantity) AS BIGINT) % 21 AS c,
         CAST(sum(l_quantity) AS BIGINT) AS q
  FROM lineitem
  GROUP BY l_suppkey, CAST(l_shipdate AS DATE)
)
SELECT 'S' || CAST(100000 + l_suppkey AS VARCHAR) AS stock_symbol,
       date,
       CAST(o AS DOUBLE) / 16 AS open,
       CAST(greatest(o, c) + q % 7 AS DOUBLE) / 16 AS high,
       CAST(least(o, c) - q % 5 AS DOUBLE) / 16 AS low,
       CAST(c AS DOUBLE) / 16 AS close,
       CAST(c - 4 * (2002 - year(date)) AS DOUBLE) / 16 AS adj_close,
       q * 100 AS volume
FROM d

), b AS (
  SELECT stock_symbol, CAST(year(date) AS INTEGER) AS year, date, 0 AS row_id,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
         CAST(volume AS DOUBLE) AS volume
  FROM bars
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
