"""Parquet and JDBC readers for the platform's tables, and storage for results."""
