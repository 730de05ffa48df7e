"""Restore source files from archive tables of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat_ws,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from starmill.runtime import make_scratch_path
from starmill.sources.csv_files import STANDARD_CSV, CsvDialect


def restore_json_files(lines_df: DataFrame) -> str:
    """Write the `line` column as JSON Lines files to a new scratch directory and return its path."""
    output_dir = make_scratch_path(lines_df.sparkSession, "json")
    lines_df.select("line").write.text(output_dir)
    return output_dir


def restore_csv_files(
    lines_df: DataFrame, schema: StructType, dialect: CsvDialect = STANDARD_CSV
) -> str:
    """Write the `line` column as CSV files with headers to a new scratch directory and return its path."""
    # Each task writes one file. The ID of its first row is the partition ID with the lower 33 bits all zero.
    is_first_row = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    header = dialect.header(schema) + dialect.line_end

    output_dir = make_scratch_path(lines_df.sparkSession, "csv")
    text = concat_ws("", when(is_first_row, header), "line")
    lines_df.select(text).write.text(output_dir, lineSep=dialect.line_end)
    return output_dir
