-- Header check of every landed CSV file.
WITH h AS (
  SELECT source_file, string_split(regexp_replace(line, '\r$', ''), ',') AS header
  FROM landing_lines
  WHERE line_no = 1 AND suffix(source_file, '.csv')
), r AS (
  SELECT *, CASE WHEN starts_with(source_file, 'incoming/') THEN ['date','open','high','low','close','adj_close','volume','stock_symbol']
                 WHEN starts_with(source_file, 'exports/') THEN ['date','open','high','low','close','adj_close','volume','file_name'] END AS req
  FROM h
)
SELECT source_file, CAST(len(header) AS INTEGER) AS header_columns,
       CAST(len(list_filter(header, lambda x: NOT coalesce(list_contains(req, x), false))) AS INTEGER) AS extra_columns,
       list_filter(req, lambda x: NOT list_contains(header, x))[1] AS missing_column
FROM r
