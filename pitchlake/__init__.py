"""Load football XML feeds into a normalized, audited Parquet data model with Apache Spark."""

__version__ = "0.1.0"
