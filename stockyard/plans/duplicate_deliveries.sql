-- Symbol-dates delivered more than once on the topic.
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
)
SELECT stock_symbol, date, count(*) AS deliveries,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM a GROUP BY stock_symbol, date HAVING count(*) > 1
