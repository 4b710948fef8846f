"""Real-time analytics for an online shop, built on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
