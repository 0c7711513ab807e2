"""pricewake: measure how market prices move after news events, on Spark.

The package cleans landed price bars, trades and news articles into typed
tables, matches every article to the nearest price bar at fixed horizons,
derives returns and spike flags, loads an idempotent star schema, and builds
market and pipeline-health reports. Every operation is a function from
DataFrames to DataFrames; the caller owns the session and the paths.
"""

__all__ = ["session"]
