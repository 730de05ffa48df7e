"""Filters for the common output of the validating readers: parsed fields, the raw `line` and a reject `reason`.

`reason` is null for valid records and otherwise says why the record was rejected or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Reason code for blank lines and headers, which are neither valid nor rejected.
SKIPPED = "skipped"


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NULL").drop("line", "reason")


def filter_rejected_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the records to quarantine, with `extra_cols`, the reject reason and the raw line."""
    return parsed_df.where(col("reason") != SKIPPED).select(
        *extra_cols, "reason", "line"
    )
