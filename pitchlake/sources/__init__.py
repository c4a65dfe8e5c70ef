"""Data sources and sinks: drop folders, XML, Parquet tables and relational databases."""
