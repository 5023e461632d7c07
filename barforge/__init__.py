"""barforge: a Spark-native ELT and analytics library for daily market bars.

It turns market-data API responses into a raw bar history, builds a star
schema per market (date and price dimensions around a trading-volume fact),
computes per-symbol averages and runs the project's data tests, all with the
DataFrame API.
"""

__version__ = "0.1.0"
