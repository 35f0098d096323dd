-- Per column of the history: missing and infinite counts, smallest and largest values.
  SELECT 'open' AS column_name,
         CAST(count_if(open IS NULL OR lower(CAST(open AS VARCHAR)) LIKE '%nan') AS BIGINT) AS null_count,
         CAST(count_if(lower(CAST(open AS VARCHAR)) LIKE '%inf') AS BIGINT) AS inf_count,
         min(CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(open AS DOUBLE) END) AS min_value, max(CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(open AS DOUBLE) END) AS max_value
  FROM bar_history
UNION ALL
  SELECT 'high' AS column_name,
         CAST(count_if(high IS NULL OR lower(CAST(high AS VARCHAR)) LIKE '%nan') AS BIGINT) AS null_count,
         CAST(count_if(lower(CAST(high AS VARCHAR)) LIKE '%inf') AS BIGINT) AS inf_count,
         min(CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(high AS DOUBLE) END) AS min_value, max(CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(high AS DOUBLE) END) AS max_value
  FROM bar_history
UNION ALL
  SELECT 'low' AS column_name,
         CAST(count_if(low IS NULL OR lower(CAST(low AS VARCHAR)) LIKE '%nan') AS BIGINT) AS null_count,
         CAST(count_if(lower(CAST(low AS VARCHAR)) LIKE '%inf') AS BIGINT) AS inf_count,
         min(CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(low AS DOUBLE) END) AS min_value, max(CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(low AS DOUBLE) END) AS max_value
  FROM bar_history
UNION ALL
  SELECT 'close' AS column_name,
         CAST(count_if(close IS NULL OR lower(CAST(close AS VARCHAR)) LIKE '%nan') AS BIGINT) AS null_count,
         CAST(count_if(lower(CAST(close AS VARCHAR)) LIKE '%inf') AS BIGINT) AS inf_count,
         min(CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(close AS DOUBLE) END) AS min_value, max(CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(close AS DOUBLE) END) AS max_value
  FROM bar_history
UNION ALL
  SELECT 'adj_close' AS column_name,
         CAST(count_if(adj_close IS NULL OR lower(CAST(adj_close AS VARCHAR)) LIKE '%nan') AS BIGINT) AS null_count,
         CAST(count_if(lower(CAST(adj_close AS VARCHAR)) LIKE '%inf') AS BIGINT) AS inf_count,
         min(CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(adj_close AS DOUBLE) END) AS min_value, max(CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(adj_close AS DOUBLE) END) AS max_value
  FROM bar_history
UNION ALL
  SELECT 'volume' AS column_name,
         CAST(count_if(volume IS NULL OR lower(CAST(volume AS VARCHAR)) LIKE '%nan') AS BIGINT) AS null_count,
         CAST(count_if(lower(CAST(volume AS VARCHAR)) LIKE '%inf') AS BIGINT) AS inf_count,
         min(CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(volume AS DOUBLE) END) AS min_value, max(CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(volume AS DOUBLE) END) AS max_value
  FROM bar_history
UNION ALL
  SELECT 'date', CAST(count_if(date IS NULL) AS BIGINT), CAST(0 AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM bar_history
UNION ALL
  SELECT 'stock_symbol', CAST(count_if(stock_symbol IS NULL) AS BIGINT), CAST(0 AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM bar_history
