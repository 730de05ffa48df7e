"""The protocol that load targets implement, and staged replacement of multiple tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from starmill.operators.frames import union_all
from starmill.runtime import run_concurrently

# Reads a key column, given the table name and column name.
KeyReader = Callable[[str, str], DataFrame]


class Target(Protocol):
    """A table store in which staged rows are not visible to readers until they are published."""

    spark: SparkSession

    def check(self, table: str, schema: StructType) -> None:
        """Raise `UnsupportedColumnError` if the target doesn't support a column in `schema`."""

    def stage(self, table: str, df: DataFrame) -> Any:
        """Write rows to a staging location and return a handle for `publish`."""

    def publish(self, staged: Any) -> None:
        """Replace the table's contents with the staged rows."""

    def discard(self, staged: Any) -> None:
        """Remove staged rows that will not be published."""

    def read_key(self, table: str, column: str) -> DataFrame:
        """Read a key column from a stored table."""

    def read_staged_key(self, staged: Any, column: str) -> DataFrame:
        """Read a key column from staged rows."""

    def count(self, table: str) -> DataFrame:
        """Return the table's row count as a single-row, single-column DataFrame."""


def replace_tables(
    target: Target,
    tables: Mapping[str, DataFrame],
    verify: Callable[[KeyReader], None] = lambda read_key: None,
) -> None:
    """Check all schemas, stage the tables concurrently, `verify` them, and publish them in the given order.

    If the schema check, staging or verification fails for any table, none is replaced.
    """
    staged = {}

    def stage_table(name: str) -> None:
        staged[name] = target.stage(name, tables[name])

    for name, df in tables.items():
        target.check(name, df.schema)
    try:
        run_concurrently(target.spark, *(partial(stage_table, name) for name in tables))
        verify(lambda name, column: target.read_staged_key(staged[name], column))
    except Exception:
        for staged_write in staged.values():
            target.discard(staged_write)
        raise
    for name in tables:
        target.publish(staged[name])


def count_stored_rows(target: Target, tables: Iterable[str]) -> DataFrame:
    """Return `table_name` and `row_count` for each stored table, with the counts computed by the target."""
    return union_all(
        target.count(name)
        .toDF("n")
        .select(lit(name).alias("table_name"), expr("CAST(n AS BIGINT) AS row_count"))
        for name in tables
    )
