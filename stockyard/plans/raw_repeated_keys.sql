-- (file_name, date) pairs of the raw table that occur more than once.
SELECT file_name, date, count(*) AS copies,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
       min(id) AS first_id, max(id) AS last_id
FROM stock_bars_raw
GROUP BY file_name, date
HAVING count(*) > 1
