"""Readers for Parquet tables, JSON Lines, CSV files and relational databases."""
