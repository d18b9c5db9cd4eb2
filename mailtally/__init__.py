"""Email-quality analytics for large contact tables, on Apache Spark."""

__version__ = "0.1.0"
