-- Per-bar range, intraday return and volume change within each symbol.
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
