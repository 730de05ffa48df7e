"""Schema validation and numeric type mappings for relational targets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import (
    AtomicType,
    FloatType,
    StructField,
    StructType,
    VariantType,
)

TypePolicy = Mapping[str, str]

# The warehouse stores all numeric and boolean columns as decimals. Unlisted types are left unchanged.
DECIMAL_NUMBERS: TypePolicy = {
    "boolean": "decimal(1,0)",
    "tinyint": "decimal(3,0)",
    "smallint": "decimal(5,0)",
    "int": "decimal(10,0)",
    "bigint": "decimal(19,0)",
    "float": "decimal(19,4)",
    "double": "decimal(19,4)",
}

# Applies no casts, so coordinates keep their full precision.
NATIVE_NUMBERS: TypePolicy = {}


class UnsupportedColumnError(TypeError):
    """Raised when a table has columns that its target doesn't support."""

    def __init__(self, table: str, fields: list[StructField]):
        self.columns = [field.name for field in fields]
        column_details = ", ".join(
            f"{field.name} ({field.dataType.simpleString()})" for field in fields
        )
        super().__init__(
            f"The target can't hold these columns of {table}: {column_details}"
        )


def require_flat_schema(schema: StructType, table: str = "the table") -> None:
    """Raise `UnsupportedColumnError` listing any struct, array, map, variant or untyped null columns."""
    unsupported_fields = [
        f
        for f in schema
        if not isinstance(f.dataType, AtomicType) or isinstance(f.dataType, VariantType)
    ]
    if unsupported_fields:
        raise UnsupportedColumnError(table, unsupported_fields)


def cast_column(field: StructField, policy: TypePolicy) -> Column:
    """Cast a column according to `policy`, rounding half away from zero. NaN and out-of-range values become null."""
    column = col(f"`{field.name}`")
    target_type = policy.get(field.dataType.simpleString())
    if target_type is None:
        return column
    if isinstance(field.dataType, FloatType):
        # Cast via string, because widening a float directly would introduce spurious digits.
        column = column.cast("string")
    return column.try_cast(target_type)


def apply_type_policy(df: DataFrame, policy: TypePolicy = DECIMAL_NUMBERS) -> DataFrame:
    """Cast each column of a flat DataFrame according to `policy`."""
    require_flat_schema(df.schema)
    return df.select(
        *(cast_column(field, policy).alias(field.name) for field in df.schema)
    )


def count_nulled_values(
    df: DataFrame, policy: TypePolicy = DECIMAL_NUMBERS
) -> dict[str, int]:
    """Count the values that `apply_type_policy` would convert to null in each cast column."""
    nulled_counts = [
        (count(f"`{field.name}`") - count(cast_column(field, policy))).alias(field.name)
        for field in df.schema
        if field.dataType.simpleString() in policy
    ]
    return df.agg(*nulled_counts).first().asDict() if nulled_counts else {}
