-- Spellings of shares that have more than one, with their rows in each table.
WITH s AS (
  SELECT file_name AS spelling, 1 AS r, 0 AS h, 0 AS p FROM stock_bars_raw
  UNION ALL SELECT stock_symbol, 0, 1, 0 FROM bar_history
  UNION ALL SELECT stock_symbol, 0, 0, 1 FROM stored_predictions
), c AS (
  SELECT spelling, lower(trim(spelling, ' ')) AS share, CAST(sum(r) AS BIGINT) AS raw_rows,
         CAST(sum(h) AS BIGINT) AS history_rows, CAST(sum(p) AS BIGINT) AS prediction_rows, count(*) AS n
  FROM s WHERE spelling IS NOT NULL GROUP BY spelling
)
SELECT spelling, first_value(spelling) OVER (PARTITION BY share ORDER BY n DESC, spelling) AS preferred,
       raw_rows, history_rows, prediction_rows
FROM c
QUALIFY count(*) OVER (PARTITION BY share) > 1
