"""Readers and writers for JSON Lines, Parquet, the catalog and JDBC."""
