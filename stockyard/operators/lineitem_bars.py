"""Stand-in daily bars derived from the shared TPC-H style lineitem table.

One symbol per supplier and one bar per ship day.  The rule uses only min,
max and sum, so it does not depend on row order, and every price is a
multiple of 1/16, so sums are exact in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lineitem_bars(lineitem: DataFrame) -> DataFrame:
    day = F.col("l_shipdate").cast("date")
    daily = lineitem.groupBy("l_suppkey", day.alias("date")).agg(
        (F.floor(F.min("l_extendedprice") / 100).cast("bigint") + 800).alias("o"),
        F.floor(F.max("l_extendedprice") / 100).cast("bigint").alias("hi_price"),
        F.sum("l_quantity").cast("bigint").alias("q"),
    )
    o, q = F.col("o"), F.col("q")
    c = F.col("hi_price") + 790 + q % 21
    return daily.select(
        F.concat(F.lit("S"), (F.col("l_suppkey") + 100000).cast("string")).alias("stock_symbol"),
        "date",
        (o.cast("double") / 16).alias("open"),
        ((F.greatest(o, c) + q % 7).cast("double") / 16).alias("high"),
        ((F.least(o, c) - q % 5).cast("double") / 16).alias("low"),
        (c.cast("double") / 16).alias("close"),
        ((c - 4 * (2002 - F.year("date"))).cast("double") / 16).alias("adj_close"),
        (q * 100).alias("volume"),
    )
