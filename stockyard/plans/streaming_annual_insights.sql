-- Annual insights over the accepted topic bars, ties broken by publication.
WITH m AS (
  SELECT topic_partition, msg_offset, CAST(msg_ts AS TIMESTAMP) AS msg_ts, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
  FROM quote_messages
), d AS (
  SELECT *, CASE WHEN is_obj THEN json_extract_string(value, '$.date') END AS date_t FROM m
), r AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_json'
                 WHEN date_t IS NULL OR date_t = '' THEN 'missing_date'
                 WHEN try_strptime(date_t, '%Y-%m-%d') IS NULL THEN 'bad_date' END AS reason
  FROM d
), a AS (
  SELECT topic_partition, msg_offset, msg_ts,
         CAST(year(CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
         CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE) AS date,
         TRY_CAST(json_extract_string(value, '$.open') AS DOUBLE) AS open,
         TRY_CAST(json_extract_string(value, '$.high') AS DOUBLE) AS high,
         TRY_CAST(json_extract_string(value, '$.low') AS DOUBLE) AS low,
         TRY_CAST(json_extract_string(value, '$.close') AS DOUBLE) AS close,
         TRY_CAST(json_extract_string(value, '$.adj_close') AS DOUBLE) AS adj_close,
         TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.volume') AS DOUBLE)) AS BIGINT) AS volume,
         json_extract_string(value, '$.stock_symbol') AS stock_symbol
  FROM r WHERE reason IS NULL
), b AS (
  SELECT stock_symbol, CAST(year(date) AS INTEGER) AS year, date, (msg_ts, topic_partition, msg_offset) AS row_id,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
         CAST(volume AS DOUBLE) AS volume
  FROM a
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
