"""Schema inference for JSON Lines files that preserves rare keys and values with conflicting types."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from starmill.runtime import materialize, run_concurrently, make_scratch_path
from starmill.sources.json_lines import (
    validate_json_objects,
    prefix_json_strings,
    read_json,
    read_lines,
)
from starmill.sources.records import filter_rejected_records


def read_json_with_inferred_schema(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return typed, nested records for lines that are a single JSON object, and the rejected non-blank lines.

    A field is inferred as bigint, double or boolean if all its values across all files have that type. Otherwise it
    is a string that preserves each value's original text. Column names are case-insensitive, so among keys that differ
    only in case, all but the closest to lowercase get underscore suffixes. If no line has a key, the schema is empty.
    """
    lines_df = materialize(validate_json_objects(read_lines(spark, path)))
    valid_df = lines_df.where("reason IS NULL").select("line")
    valid_path = make_scratch_path(spark, "objects")
    inference_path = make_scratch_path(spark, "shapes")
    # Spark's schema inference treats empty strings as null and drops empty keys, so infer from prefixed strings.
    run_concurrently(
        spark,
        lambda: valid_df.write.text(valid_path),
        lambda: valid_df.select(prefix_json_strings("line")).write.text(inference_path),
    )

    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    options = {"lineSep": "\n", "columnNameOfCorruptRecord": uuid.uuid4().hex}
    schema = _rename_nested_fields(
        read_json(case_sensitive_spark, inference_path, **options).schema,
        lambda prefixed: [name[1:] for name in prefixed],
    )
    record = (
        struct("*")
        .cast(_rename_nested_fields(schema, _resolve_case_collisions))
        .alias("record")
    )
    return read_json(case_sensitive_spark, valid_path, schema, **options).select(
        record
    ).select("record.*"), filter_rejected_records(lines_df)


def _rename_nested_fields(
    data_type: DataType, rename: Callable[[list[str]], list[str]]
) -> DataType:
    """Recursively apply `rename` to the field names of every struct in `data_type`."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_nested_fields(data_type.elementType, rename))
    if isinstance(data_type, StructType):
        fields = zip(rename(data_type.names), data_type, strict=True)
        return StructType(
            [
                StructField(name, _rename_nested_fields(field.dataType, rename))
                for name, field in fields
            ]
        )
    return data_type


def _resolve_case_collisions(names: list[str]) -> list[str]:
    resolved_names: dict[str, str] = {}
    for name in reversed(names):
        while name.lower() in resolved_names:
            name += "_"
        resolved_names[name.lower()] = name
    return list(reversed(resolved_names.values()))
