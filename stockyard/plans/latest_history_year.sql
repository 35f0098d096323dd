-- Latest calendar year of the bar history.
SELECT CAST(max(year(date)) AS INTEGER) AS latest_year FROM bar_history
