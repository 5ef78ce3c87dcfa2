"""Job market analytics on Spark, from raw job board responses to skill and salary reports."""

__version__ = "0.1.0"
