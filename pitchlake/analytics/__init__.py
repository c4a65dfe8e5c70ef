"""Data quality, operational and football reports and models, built on the landing tables and logs."""
