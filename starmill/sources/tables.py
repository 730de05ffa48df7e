"""Readers for the review site's raw tables, stored as `<name>.parquet` files or directories in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.operators.frames import ensure_parallelism

TABLE_SCHEMAS = {
    "businesses": schemas.BUSINESS_SCHEMA,
    "site_users": schemas.USER_SCHEMA,
    "reviews": schemas.REVIEW_SCHEMA,
    "tips": schemas.TIP_SCHEMA,
    "checkins": schemas.CHECKIN_SCHEMA,
    "business_lines": schemas.LINE_SCHEMA,
    "checkin_lines": schemas.LINE_SCHEMA,
    "tip_lines": schemas.LINE_SCHEMA,
    "business_changes": schemas.BUSINESS_CHANGE_SCHEMA,
    "review_changes": schemas.REVIEW_CHANGE_SCHEMA,
    "erasure_requests": schemas.ERASURE_REQUEST_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Like `read_table`, but repartitioned to use all cores, for jobs with expensive per-row processing."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def read_stored_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but omit declared columns missing from the files instead of silently returning nulls."""
    stored_columns = {
        column.lower() for column in spark.read.parquet(_path(data_dir, name)).columns
    }
    df = read_table(spark, data_dir, name)
    return df.select(*(column for column in df.columns if column in stored_columns))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
