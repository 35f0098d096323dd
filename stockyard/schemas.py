"""Declared schemas of the datasets the jobs read and write."""

from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
NUMERIC_COLUMNS = PRICE_COLUMNS + ["volume"]
# The eight columns a cleaned yearly file must carry, in the order they are checked.
BAR_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "stock_symbol"]
# A bulk-export file carries the symbol in file_name instead of stock_symbol.
EXPORT_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "file_name"]

BAR_FIELDS = [
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
]

BARS = T.StructType(BAR_FIELDS + [T.StructField("stock_symbol", T.StringType())])

BAR_HISTORY = T.StructType(
    [T.StructField("row_id", T.LongType())] + BAR_FIELDS + [T.StructField("stock_symbol", T.StringType())]
)

RAW_BARS = T.StructType(
    [T.StructField("id", T.LongType())] + BAR_FIELDS + [T.StructField("file_name", T.StringType())]
)

QUOTE_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

EXTRACT_CURSOR = T.StructType([T.StructField("id", T.LongType()), T.StructField("date", T.DateType())])

# The fields of one topic message, decoded as text and cast afterwards, so that
# an odd number spoils no message and a volume keeps every digit.
MESSAGE_FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in BAR_COLUMNS])

ANNUAL_INSIGHTS_COLUMNS = [
    "stock_symbol",
    "year",
    "annual_avg_price",
    "annual_volatility",
    "annual_max_price",
    "annual_min_price",
    "price_range",
    "avg_volume",
    "days_price_up",
    "days_price_down",
    "annual_cumulative_return",
    "annual_end_performance",
    "last_traded_date",
]

# Result-table scale of each stored measure: 4 places for prices, 6 for the
# volatility and the two return measures (NUMERIC(10,4) / NUMERIC(10,6)).
INSIGHT_SCALES = {
    "annual_avg_price": 4,
    "annual_volatility": 6,
    "annual_max_price": 4,
    "annual_min_price": 4,
    "price_range": 4,
    "annual_cumulative_return": 6,
    "annual_end_performance": 6,
}
SYMBOL_MAX_LENGTH = 10

FEATURE_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "price_range",
    "daily_return",
    "volume_change",
]
LABEL_COLUMN = "annual_cumulative_return"
