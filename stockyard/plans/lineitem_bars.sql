-- Stand-in daily bars: one symbol per supplier, one bar per ship day.
WITH d AS (
  SELECT l_suppkey, CAST(l_shipdate AS DATE) AS date,
         CAST(floor(min(l_extendedprice) / 100) AS BIGINT) + 800 AS o,
         CAST(floor(max(l_extendedprice) / 100) AS BIGINT) + 790
           + CAST(sum(l_quantity) AS BIGINT) % 21 AS c,
         CAST(sum(l_quantity) AS BIGINT) AS q
  FROM lineitem
  GROUP BY l_suppkey, CAST(l_shipdate AS DATE)
)
SELECT 'S' || CAST(100000 + l_suppkey AS VARCHAR) AS stock_symbol,
       date,
       CAST(o AS DOUBLE) / 16 AS open,
       CAST(greatest(o, c) + q % 7 AS DOUBLE) / 16 AS high,
       CAST(least(o, c) - q % 5 AS DOUBLE) / 16 AS low,
       CAST(c AS DOUBLE) / 16 AS close,
       CAST(c - 4 * (2002 - year(date)) AS DOUBLE) / 16 AS adj_close,
       q * 100 AS volume
FROM d
