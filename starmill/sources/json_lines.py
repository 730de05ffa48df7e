"""Plain and validating readers for JSON Lines files, plus key and type profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starmill.operators.frames import compute_once
from starmill.sources.records import SKIPPED

_END_SENTINEL = "_end_of_line"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "trouble",
}

# The closing quote is optional to avoid rescanning a truncated string from each quote inside it.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read JSON Lines without validation. Omitting `schema` requires an extra full scan to infer it."""
    return spark.read.options(**options).json(path, schema=schema)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively read the files at `path` into a `line` column. Large files are split across tasks."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF("line")


def parse_json_lines(
    lines_df: DataFrame, schema: StructType, key: str, strings_only: Sequence[str] = ()
) -> DataFrame:
    """Parse each `line`, adding the `schema` fields and a reject `reason`.

    A line is valid if it is one complete JSON object whose `key` is a non-empty string. A value of the
    wrong type becomes null without affecting other fields. String fields accept any value as raw text,
    so 75001 becomes '75001', unless the field is listed in `strings_only`.
    """
    strict_fields = {key, *strings_only}
    fields = [
        StructField(field.name, VariantType()) if field.name in strict_fields else field
        for field in schema
    ]
    parsed_df = _add_parsed_object(
        lines_df, StructType([*fields, StructField(_END_SENTINEL, VariantType())])
    )

    def extract_field(name: str) -> Column:
        value = col(f"_object.`{name}`")
        return (
            when(schema_of_variant(value) == "STRING", value.cast("string"))
            if name in strict_fields
            else value
        )

    reason = _get_non_object_reason().when(
        coalesce(extract_field(key), lit("")) == "", f"no_{key}"
    )
    return parsed_df.select(
        *lines_df.columns,
        *(extract_field(name).alias(name) for name in schema.names),
        reason.alias("reason"),
    )


def validate_json_objects(lines_df: DataFrame) -> DataFrame:
    """Add a reject `reason` to each `line` that isn't one complete JSON object, regardless of its keys."""
    parsed_df = _add_parsed_object(
        lines_df, StructType([StructField(_END_SENTINEL, VariantType())])
    )
    return parsed_df.select(*lines_df.columns, _get_non_object_reason().alias("reason"))


def prefix_json_strings(line: Column | str) -> Column:
    """Prefix every key and string value in the JSON text with `~`."""
    return regexp_replace(line, _JSON_STRING_PATTERN, '"~$1')


def discover_schema(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the lines in which each `path` occurs with each `json_type`, grouped by `group_cols`.

    Paths cover top-level keys and one level of nested object keys. Unlike schema inference, this
    reports conflicting types separately, with the frequency of each.
    """
    map_type = MapType(StringType(), StringType())

    def encode_typed_path(value: Column, *keys: Column) -> Column:
        # Encode as a string: array_distinct deduplicates strings by hashing but compares structs pairwise.
        return concat(
            _infer_json_type(value),
            lit(":"),
            concat_ws(".", *(substr(key, lit(2)) for key in keys)),
        )

    def extract_typed_paths(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        child_entries = map_entries(
            from_json(
                when(value.startswith("{"), value), map_type, _STRICT_JSON_OPTIONS
            )
        )
        child_paths = transform(
            child_entries,
            lambda child: encode_typed_path(child["value"], key, child["key"]),
        )
        return concat(
            array(encode_typed_path(value, key)), coalesce(child_paths, array())
        )

    # Prefix all keys and string values first, since "7" and 7 are indistinguishable once parsed as strings.
    parsed_df = _add_parsed_object(
        lines_df.withColumn("line", prefix_json_strings("line")), map_type
    )
    typed_paths = array_distinct(
        flatten(transform(map_entries("_object"), extract_typed_paths))
    )
    counts_df = (
        parsed_df.select(*group_cols, explode(typed_paths).alias("found"))
        .groupBy(*group_cols, "found")
        .count()
    )
    return counts_df.selectExpr(
        *group_cols,
        "substring(found, instr(found, ':') + 1) AS path",
        "substring_index(found, ':', 1) AS json_type",
        "count AS n_lines",
    )


def _add_parsed_object(
    lines_df: DataFrame, object_type: StructType | MapType
) -> DataFrame:
    """Add `_object`: the parsed `line` if it is exactly one JSON object, otherwise null.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the line is wrapped
    in an array followed by a sentinel, which is the second element only if there is no trailing content.
    """
    line, sentinel = col("line"), xxhash64("line")
    wrapped = concat(
        lit('{"items":['),
        line,
        lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(object_type)),
            StructField("trouble", StringType()),
        ]
    )
    parsed_df = compute_once(
        lines_df, _envelope=from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )

    items = col("_envelope.items")
    # The parser flags both syntax errors and type mismatches; a parse that skips all values flags only the former.
    syntax_check = from_json(
        wrapped, "absent string, trouble string", _STRICT_JSON_OPTIONS
    )
    is_well_formed = isnull("_envelope.trouble") | syntax_check["trouble"].isNull()
    is_complete = (
        get(items, 1)[_END_SENTINEL].try_cast("long") == sentinel
    ) & is_well_formed
    return compute_once(parsed_df, _object=when(is_complete, get(items, 0))).drop(
        "_envelope"
    )


def _get_non_object_reason() -> Column:
    return when(~col("line").rlike(r"(?U)\S"), SKIPPED).when(
        isnull("_object"), "not_an_object"
    )


def _infer_json_type(prefixed_value: Column) -> Column:
    first_char = prefixed_value.substr(1, 1)
    return (
        when(prefixed_value.isNull(), "null")
        .when(first_char == "~", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(prefixed_value.rlike(r"\A-?\d++\z"), "integer")
        .otherwise("decimal")
    )
