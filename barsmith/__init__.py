"""barsmith: market time-series analytics on Spark.

Cleans daily price bars for many instruments at once, derives technical
indicators with window functions, trains and ranks regression models on the
cluster, rolls forecasts forward, and returns trading signals, risk measures
and report tables as ordinary DataFrames.
"""

__version__ = "0.1.0"
