-- Rows, symbols, date span and repeated symbol-dates of each history year.
WITH k AS (SELECT year(date) AS year, stock_symbol, date, count(*) AS n FROM bar_history GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT stock_symbol) AS symbols,
       min(date) AS first_date, max(date) AS last_date, count_if(n > 1)::BIGINT AS duplicate_keys
FROM k GROUP BY year
