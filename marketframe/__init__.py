"""marketframe: market time series and option-contract analytics on Spark.

Ticks become bars, bars become indicators, pivots and signals, and signals become option
contracts, for every instrument at once, as DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
