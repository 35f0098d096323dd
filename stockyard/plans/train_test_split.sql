-- Reproducible 80/20 split of the annual training rows by md5 of '42|symbol|year'.
WITH t AS (
WITH daily AS (
WITH f AS (
  SELECT *, last_value(volume IGNORE NULLS) OVER (PARTITION BY stock_symbol ORDER BY date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume_filled
  FROM bar_history
), p AS (
  SELECT *, lag(volume_filled) OVER (PARTITION BY stock_symbol ORDER BY date, row_id) AS volume_prev
  FROM f
)
SELECT row_id, stock_symbol, date,
       coalesce(CASE WHEN lower(CAST((high - low) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (high - low) END, 0.0) AS price_range,
       coalesce(CASE WHEN lower(CAST(((close - open) / NULLIF(open, 0)) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE ((close - open) / NULLIF(open, 0)) END, 0.0) AS daily_return,
       coalesce(CASE WHEN lower(CAST((volume_filled / NULLIF(volume_prev, 0) - 1) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (volume_filled / NULLIF(volume_prev, 0) - 1) END, 0.0) AS volume_change
FROM p
), cum AS (
WITH a AS (
  SELECT *, CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE adj_close END AS adj
  FROM bar_history
), f AS (
  SELECT *, last_value(adj IGNORE NULLS) OVER (PARTITION BY stock_symbol ORDER BY date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj_filled
  FROM a
), p AS (
  SELECT *, lag(adj_filled) OVER (PARTITION BY stock_symbol ORDER BY date, row_id) AS adj_prev
  FROM f
), d AS (
  SELECT *, coalesce(CASE WHEN lower(CAST((adj_filled / NULLIF(adj_prev, 0) - 1) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (adj_filled / NULLIF(adj_prev, 0) - 1) END, 0.0) AS day_return
  FROM p
)
SELECT row_id, stock_symbol, date, day_return,
       sum(day_return) OVER (PARTITION BY stock_symbol ORDER BY date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_return
FROM d
), g AS (
  SELECT h.stock_symbol, CAST(year(h.date) AS INTEGER) AS year,
         avg(coalesce(CASE WHEN lower(CAST((CAST(h.open AS DOUBLE)) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (CAST(h.open AS DOUBLE)) END, 0.0)) AS open, avg(coalesce(CASE WHEN lower(CAST((CAST(h.high AS DOUBLE)) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (CAST(h.high AS DOUBLE)) END, 0.0)) AS high,
         avg(coalesce(CASE WHEN lower(CAST((CAST(h.low AS DOUBLE)) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (CAST(h.low AS DOUBLE)) END, 0.0)) AS low, avg(coalesce(CASE WHEN lower(CAST((CAST(h.close AS DOUBLE)) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (CAST(h.close AS DOUBLE)) END, 0.0)) AS close,
         avg(coalesce(CASE WHEN lower(CAST((CAST(h.adj_close AS DOUBLE)) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (CAST(h.adj_close AS DOUBLE)) END, 0.0)) AS adj_close, avg(coalesce(CASE WHEN lower(CAST((CAST(h.volume AS DOUBLE)) AS VARCHAR)) LIKE '%nan' THEN NULL ELSE (CAST(h.volume AS DOUBLE)) END, 0.0)) AS volume,
         avg(d.price_range) AS price_range, sum(d.daily_return) AS daily_return,
         sum(d.volume_change) AS volume_change,
         arg_max(c.cumulative_return, (h.date, h.row_id)) AS annual_cumulative_return
  FROM bar_history h JOIN daily d USING (row_id) JOIN cum c USING (row_id)
  GROUP BY h.stock_symbol, year
)
SELECT * FROM g WHERE open IS NOT NULL AND NOT (lower(CAST(open AS VARCHAR)) LIKE '%nan') AND abs(open) < 'inf'::DOUBLE AND high IS NOT NULL AND NOT (lower(CAST(high AS VARCHAR)) LIKE '%nan') AND abs(high) < 'inf'::DOUBLE AND low IS NOT NULL AND NOT (lower(CAST(low AS VARCHAR)) LIKE '%nan') AND abs(low) < 'inf'::DOUBLE AND close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan') AND abs(close) < 'inf'::DOUBLE AND adj_close IS NOT NULL AND NOT (lower(CAST(adj_close AS VARCHAR)) LIKE '%nan') AND abs(adj_close) < 'inf'::DOUBLE AND volume IS NOT NULL AND NOT (lower(CAST(volume AS VARCHAR)) LIKE '%nan') AND abs(volume) < 'inf'::DOUBLE AND price_range IS NOT NULL AND NOT (lower(CAST(price_range AS VARCHAR)) LIKE '%nan') AND abs(price_range) < 'inf'::DOUBLE AND daily_return IS NOT NULL AND NOT (lower(CAST(daily_return AS VARCHAR)) LIKE '%nan') AND abs(daily_return) < 'inf'::DOUBLE AND volume_change IS NOT NULL AND NOT (lower(CAST(volume_change AS VARCHAR)) LIKE '%nan') AND abs(volume_change) < 'inf'::DOUBLE AND annual_cumulative_return IS NOT NULL AND NOT (lower(CAST(annual_cumulative_return AS VARCHAR)) LIKE '%nan') AND abs(annual_cumulative_return) < 'inf'::DOUBLE
), k AS (
  SELECT stock_symbol, year, md5('42|' || stock_symbol || '|' || CAST(year AS VARCHAR)) AS h FROM t
), n AS (SELECT count(*) AS n FROM k)
SELECT stock_symbol, year, row_number() OVER (ORDER BY h, stock_symbol, year) <= ceil(0.2 * n) AS is_test
FROM k, n
