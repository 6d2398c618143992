"""Sales analytics and revenue forecasting for retail order lines, on Apache Spark."""

__version__ = "0.2.0"
