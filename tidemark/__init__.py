"""tidemark: a Spark-native lake for market prices and financial news.

Raw CSV, JSON and XML feeds become one Bronze record shape; Silver cleans
and deduplicates them; Gold holds daily and intraday bars, returns,
volatility, movers and headline tone.  Serving queries answer catalogue,
series and comparison requests.  Every step is a DataFrame transformation,
so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
