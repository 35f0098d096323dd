-- Conformed insights of the years the landed files touch, over the history extended by the append.
WITH l AS (
  SELECT line_id, source_file, line_no, regexp_replace(line, '\r$', '') AS line
  FROM landing_lines
  WHERE starts_with(source_file, 'incoming/') AND suffix(source_file, '.csv')
), h AS (
  SELECT source_file, string_split(line, ',') AS header FROM l WHERE line_no = 1
), ok AS (
  SELECT * FROM h WHERE list_has_all(header, ['date','open','high','low','close','adj_close','volume','stock_symbol'])
), m AS (
  SELECT l.line_id, l.source_file, CAST(l.line_no AS INTEGER) AS line_no,
         len(string_split(l.line, ',')) = len(ok.header) AS fields_match,
         CASE WHEN list_position(header, 'date') > 0 THEN string_split(l.line, ',')[list_position(header, 'date')] END AS date_t,
         CASE WHEN list_position(header, 'open') > 0 THEN string_split(l.line, ',')[list_position(header, 'open')] END AS open_t,
         CASE WHEN list_position(header, 'high') > 0 THEN string_split(l.line, ',')[list_position(header, 'high')] END AS high_t,
         CASE WHEN list_position(header, 'low') > 0 THEN string_split(l.line, ',')[list_position(header, 'low')] END AS low_t,
         CASE WHEN list_position(header, 'close') > 0 THEN string_split(l.line, ',')[list_position(header, 'close')] END AS close_t,
         CASE WHEN list_position(header, 'adj_close') > 0 THEN string_split(l.line, ',')[list_position(header, 'adj_close')] END AS adj_close_t,
         CASE WHEN list_position(header, 'volume') > 0 THEN string_split(l.line, ',')[list_position(header, 'volume')] END AS volume_t,
         CASE WHEN list_position(header, 'stock_symbol') > 0 THEN string_split(l.line, ',')[list_position(header, 'stock_symbol')] END AS stock_symbol_t
  FROM l JOIN ok USING (source_file)
  WHERE l.line_no > 1
), p AS (
  SELECT line_id, source_file, line_no, fields_match, coalesce(CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE), CAST(try_strptime(date_t, '%Y/%m/%d') AS DATE), CAST(try_strptime(date_t, '%m/%d/%Y') AS DATE), CAST(try_strptime(date_t, '%Y-%m-%d %H:%M:%S') AS DATE)) AS date,
         CASE WHEN regexp_full_match(open_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(open_t AS DOUBLE) WHEN open_t = 'inf' THEN 'inf'::DOUBLE WHEN open_t = '-inf' THEN '-inf'::DOUBLE END AS open, CASE WHEN regexp_full_match(high_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(high_t AS DOUBLE) WHEN high_t = 'inf' THEN 'inf'::DOUBLE WHEN high_t = '-inf' THEN '-inf'::DOUBLE END AS high, CASE WHEN regexp_full_match(low_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(low_t AS DOUBLE) WHEN low_t = 'inf' THEN 'inf'::DOUBLE WHEN low_t = '-inf' THEN '-inf'::DOUBLE END AS low, CASE WHEN regexp_full_match(close_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(close_t AS DOUBLE) WHEN close_t = 'inf' THEN 'inf'::DOUBLE WHEN close_t = '-inf' THEN '-inf'::DOUBLE END AS close, CASE WHEN regexp_full_match(adj_close_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(adj_close_t AS DOUBLE) WHEN adj_close_t = 'inf' THEN 'inf'::DOUBLE WHEN adj_close_t = '-inf' THEN '-inf'::DOUBLE END AS adj_close,
         TRY_CAST(trunc(CASE WHEN regexp_full_match(volume_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume_t AS DOUBLE) WHEN volume_t = 'inf' THEN 'inf'::DOUBLE WHEN volume_t = '-inf' THEN '-inf'::DOUBLE END) AS BIGINT) AS volume, stock_symbol_t AS stock_symbol
  FROM m
), k AS (
  SELECT * FROM p WHERE fields_match AND date IS NOT NULL AND stock_symbol IS NOT NULL AND stock_symbol <> ''
), c AS (
SELECT source_file, line_no, date,
       last_value(open IGNORE NULLS) OVER w AS open,
       last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low,
       last_value(close IGNORE NULLS) OVER w AS close,
       last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
       last_value(volume IGNORE NULLS) OVER w AS volume,
       stock_symbol
FROM k
WINDOW w AS (PARTITION BY source_file, stock_symbol ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), offsets AS (
  SELECT source_file,
         coalesce(sum(last_line) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS file_offset
  FROM (SELECT source_file, CAST(max(line_no) AS BIGINT) AS last_line FROM c GROUP BY source_file)
), o AS (
  SELECT c.*, file_offset + line_no AS lo FROM c JOIN offsets USING (source_file)
), firsts AS (
  SELECT stock_symbol, date, min(lo) AS lo FROM o GROUP BY stock_symbol, date
), chosen AS (
  SELECT o.* FROM o JOIN firsts USING (lo)
), new AS (
  SELECT * FROM chosen
  WHERE NOT EXISTS (SELECT 1 FROM bar_history b WHERE b.stock_symbol = chosen.stock_symbol AND b.date = chosen.date)
), top AS (SELECT coalesce(max(row_id), 0) AS max_row_id FROM bar_history), appended AS (
  SELECT max_row_id + lo AS row_id, source_file, line_no, date, open, high, low, close, adj_close, volume, stock_symbol,
         CAST(year(date) AS INTEGER) AS year
  FROM new, top
), touched AS (
  SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM c
), new_history AS (
  SELECT row_id, date, open, high, low, close, adj_close, volume, stock_symbol FROM bar_history
  UNION ALL
  SELECT row_id, date, open, high, low, close, adj_close, volume, stock_symbol FROM appended
), i AS (
WITH b AS (
  SELECT stock_symbol, CAST(year(date) AS INTEGER) AS year, date, row_id,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
         CAST(volume AS DOUBLE) AS volume
  FROM new_history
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
SELECT stock_symbol,
       year,
       CAST(r_annual_avg_price AS DECIMAL(10,4)) AS annual_avg_price,
       CAST(r_annual_volatility AS DECIMAL(10,6)) AS annual_volatility,
       CAST(r_annual_max_price AS DECIMAL(10,4)) AS annual_max_price,
       CAST(r_annual_min_price AS DECIMAL(10,4)) AS annual_min_price,
       CAST(r_price_range AS DECIMAL(10,4)) AS price_range,
       CAST(round(TRY_CAST(printf('%.15g', avg_volume) AS DECIMAL(38,6)), 0) AS BIGINT) AS avg_volume,
       days_price_up,
       days_price_down,
       CAST(r_annual_cumulative_return AS DECIMAL(10,6)) AS annual_cumulative_return,
       CAST(r_annual_end_performance AS DECIMAL(10,6)) AS annual_end_performance,
       last_traded_date
FROM v
WHERE len(violations) = 0 AND year IN (SELECT year FROM touched)
