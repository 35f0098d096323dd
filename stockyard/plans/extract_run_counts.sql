-- Half-open yearly extract runs from the cursor with their raw row counts.
WITH b AS (
  SELECT (SELECT arg_max(date, id) FROM extract_cursor) AS c1,
         (SELECT max(date) FROM stock_bars_raw) + 1 AS stop
), k AS (
  SELECT c1, stop, CAST(k AS INTEGER) AS run,
         CASE WHEN month(c1) = 2 AND day(c1) = 29 THEN 28 ELSE day(c1) END AS aday
  FROM b, range(1, greatest(year(stop) - year(c1) + 2, 1) + 1) AS t(k)
), w AS (
  SELECT run,
         least(CASE WHEN run = 1 THEN c1 ELSE make_date(CAST(year(c1) + run - 1 AS BIGINT), month(c1), aday) END, stop) AS window_start,
         least(make_date(CAST(year(c1) + run AS BIGINT), month(c1), aday), stop) AS window_end
  FROM k
)
SELECT run, CAST(window_start AS DATE) AS window_start, CAST(window_end AS DATE) AS window_end,
       (SELECT count(*) FROM stock_bars_raw r WHERE r.date >= w.window_start AND r.date < w.window_end) AS rows
FROM w WHERE window_start < window_end
