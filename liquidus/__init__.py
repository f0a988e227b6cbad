"""liquidus: monthly stock liquidity factors from daily trading records, on Spark.

The library ingests decoded spreadsheet exports of daily trades and
share-capital changes, cleans them, builds a stock-by-month panel and
computes liquidity, return and cross-sectional factors with built-in Spark
aggregates, joins and windows.
"""

__version__ = "0.1.0"
