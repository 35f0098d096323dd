-- Empty fields before and nulls after lenient parsing, per bar column of the yearly files.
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
  SELECT *, line_id AS lid, source_file, line_no, fields_match, coalesce(CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE), CAST(try_strptime(date_t, '%Y/%m/%d') AS DATE), CAST(try_strptime(date_t, '%m/%d/%Y') AS DATE), CAST(try_strptime(date_t, '%Y-%m-%d %H:%M:%S') AS DATE)) AS date,
         CASE WHEN regexp_full_match(open_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(open_t AS DOUBLE) WHEN open_t = 'inf' THEN 'inf'::DOUBLE WHEN open_t = '-inf' THEN '-inf'::DOUBLE END AS open, CASE WHEN regexp_full_match(high_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(high_t AS DOUBLE) WHEN high_t = 'inf' THEN 'inf'::DOUBLE WHEN high_t = '-inf' THEN '-inf'::DOUBLE END AS high, CASE WHEN regexp_full_match(low_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(low_t AS DOUBLE) WHEN low_t = 'inf' THEN 'inf'::DOUBLE WHEN low_t = '-inf' THEN '-inf'::DOUBLE END AS low, CASE WHEN regexp_full_match(close_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(close_t AS DOUBLE) WHEN close_t = 'inf' THEN 'inf'::DOUBLE WHEN close_t = '-inf' THEN '-inf'::DOUBLE END AS close, CASE WHEN regexp_full_match(adj_close_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(adj_close_t AS DOUBLE) WHEN adj_close_t = 'inf' THEN 'inf'::DOUBLE WHEN adj_close_t = '-inf' THEN '-inf'::DOUBLE END AS adj_close,
         TRY_CAST(trunc(CASE WHEN regexp_full_match(volume_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume_t AS DOUBLE) WHEN volume_t = 'inf' THEN 'inf'::DOUBLE WHEN volume_t = '-inf' THEN '-inf'::DOUBLE END) AS BIGINT) AS volume, stock_symbol_t AS stock_symbol
  FROM m
), q AS (SELECT * FROM p WHERE fields_match)
SELECT 'date' AS column_name, CAST(count_if(date_t = '') AS BIGINT) AS nulls_before, CAST(count_if(date IS NULL) AS BIGINT) AS nulls_after FROM q
UNION ALL
SELECT 'open' AS column_name, CAST(count_if(open_t = '') AS BIGINT) AS nulls_before, CAST(count_if(open IS NULL) AS BIGINT) AS nulls_after FROM q
UNION ALL
SELECT 'high' AS column_name, CAST(count_if(high_t = '') AS BIGINT) AS nulls_before, CAST(count_if(high IS NULL) AS BIGINT) AS nulls_after FROM q
UNION ALL
SELECT 'low' AS column_name, CAST(count_if(low_t = '') AS BIGINT) AS nulls_before, CAST(count_if(low IS NULL) AS BIGINT) AS nulls_after FROM q
UNION ALL
SELECT 'close' AS column_name, CAST(count_if(close_t = '') AS BIGINT) AS nulls_before, CAST(count_if(close IS NULL) AS BIGINT) AS nulls_after FROM q
UNION ALL
SELECT 'adj_close' AS column_name, CAST(count_if(adj_close_t = '') AS BIGINT) AS nulls_before, CAST(count_if(adj_close IS NULL) AS BIGINT) AS nulls_after FROM q
UNION ALL
SELECT 'volume' AS column_name, CAST(count_if(volume_t = '') AS BIGINT) AS nulls_before, CAST(count_if(volume IS NULL) AS BIGINT) AS nulls_after FROM q
UNION ALL
SELECT 'stock_symbol' AS column_name, CAST(count_if(stock_symbol_t = '') AS BIGINT) AS nulls_before, CAST(count_if(stock_symbol_t = '') AS BIGINT) AS nulls_after FROM q
