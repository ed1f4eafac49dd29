"""Football match analytics on Spark: player metrics, ratings and chemistry, in batch and streaming modes."""

__version__ = "0.1.0"
