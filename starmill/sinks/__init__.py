"""Sinks for output tables: a Parquet warehouse directory and a relational database."""
