"""Web request log lake on Spark: bronze JSON lines to silver rows to gold metrics."""

__version__ = "0.1.0"
