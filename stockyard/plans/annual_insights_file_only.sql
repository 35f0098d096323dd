-- Annual insights of each cleaned yearly file alone, ties broken by line number.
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
), b AS (
  SELECT source_file, stock_symbol, CAST(year(date) AS INTEGER) AS year, date, line_no AS row_id,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
         CAST(volume AS DOUBLE) AS volume
  FROM c
), g AS (
  SELECT source_file, stock_symbol, year,
         avg(close) AS annual_avg_price, stddev_samp(close) AS annual_volatility,
         max(close) AS annual_max_price, min(close) AS annual_min_price,
         avg(volume) AS avg_volume,
         CAST(count_if(close > open) AS INTEGER) AS days_price_up,
         CAST(count_if(close < open) AS INTEGER) AS days_price_down,
         arg_min_null(close, (date, row_id)) AS first_close,
         arg_max_null(close, (date, row_id)) AS last_close,
         max(date) AS last_traded_date
  FROM b GROUP BY source_file, stock_symbol, year
)
SELECT source_file, stock_symbol, year, annual_avg_price, annual_volatility, annual_max_price, annual_min_price,
       annual_max_price - annual_min_price AS price_range, avg_volume, days_price_up, days_price_down,
       CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close END AS annual_cumulative_return,
       last_close - first_close AS annual_end_performance, last_traded_date
FROM g
