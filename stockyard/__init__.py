"""stockyard: daily stock-bar analytics on Apache Spark.

The package loads raw price bars from tables, landed CSV files and a message
topic, extracts them incrementally, routes them by year, cleans and profiles
them, computes annual measures per symbol and fits a random forest that
estimates a symbol-year's cumulative return.  Every step is a DataFrame
transform or a Structured Streaming query; paths are always arguments.
"""

__version__ = "0.1.0"
