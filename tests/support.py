"""Test helpers for building input tables and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.catalog import with_shared_ctes
from starmill.sources.tables import TABLE_SCHEMAS

# Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def frame(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that its plan needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def failing(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is evaluated."""
    return df.repartition(2).where("assert_true(spark_partition_id() < 0) IS NULL")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to `folder` as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_line_records(texts: list[str], n_files: int = 2) -> list[dict]:
    return [
        {"line_id": n, "file_name": f"file-{n % n_files}", "line": text}
        for n, text in enumerate(texts)
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return to_tuples(run_sql(data_dir, with_shared_ctes(query)))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def to_multiset(rows: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Return rows as a multiset, rounding floats to 11 significant digits and treating NaNs as equal."""

    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.11g}")
        return repr(value) if isinstance(value, (dict, list)) else value

    return Counter(
        tuple(map(normalize_value, row))
        for row in (rows if isinstance(rows, list) else to_tuples(rows))
    )


def assert_same_rows(actual, expected) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]!r:.900}\nmissing: {missing[:3]!r:.900}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual_table, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
