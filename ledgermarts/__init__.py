"""Daily payment marts for bank postings, built on Spark DataFrames.

The package converts postings to national currency with an as-of exchange
rate join, classifies them by counterparty and by comment masks, and builds
daily payments, account and client marts. It also loads raw delimited feeds,
keeps staged tables current incrementally or as a stream, and offers data
quality, flow and network analyses over the same tables.

Every function takes and returns DataFrames (or paths); the caller owns the
SparkSession.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
