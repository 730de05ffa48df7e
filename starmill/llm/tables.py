"""Corpus tables, stored as `<name>.parquet` files or directories under a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text), `pages` (page_id, url, html) or `conversations` (conv_id, turn, role, text)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
