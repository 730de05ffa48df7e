"""Plain and validating readers for CSV files with an explicit schema."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starmill.operators.frames import compute_once
from starmill.sources.records import SKIPPED

# Spark's parser stores the raw text of each malformed record in this column.
_CORRUPT_RECORD_FIELD = StructField("_suspect", StringType())

# Matches a quoted field up to, but not including, its closing quote.
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvDialect:
    """CSV format settings. Quoted fields may contain separators and doubled quotes.

    With `multi_line`, they may also contain line breaks, so files are not splittable. Without it, each line is a
    record and large files are split across tasks. Writers use `line_end`; readers accept both LF and CRLF.
    """

    separator: str = ","
    null_token: str = "NULL"
    date_pattern: str = "yyyy-MM-dd[ HH:mm:ss]"
    line_end: str = "\n"
    multi_line: bool = True

    def options(self) -> dict[str, str]:
        return {
            "sep": self.separator,
            "nullValue": self.null_token,
            "dateFormat": self.date_pattern,
            "enableDateTimeParsingFallback": "false",
            "escape": '"',
            "multiLine": str(self.multi_line),
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
        }

    def header(self, schema: StructType) -> str:
        return self.separator.join(schema.names)


STANDARD_CSV = CsvDialect()


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    dialect: CsvDialect = STANDARD_CSV,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header row. Fields are matched by position and unparseable values become null.

    `options` are passed to Spark's reader and override the dialect. Use `read_csv_records` if files may be malformed.
    """
    return (
        spark.read.schema(schema)
        .options(**{"header": "true", **dialect.options(), **options})
        .csv(path)
    )


def read_csv_records(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    dialect: CsvDialect = STANDARD_CSV,
    reasons: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read and validate CSV files, returning the `schema` fields, a reject `reason` and the raw `line` (null if valid).

    Headers and empty lines are marked as skipped wherever they occur. The reason is 'open_quote', 'field_count', or
    the `reasons` entry for the first unparseable column (default 'bad_<column>'). Other values are preserved.

    LF and CRLF may be mixed within a file; carriage returns inside quotes are preserved. A record with an
    unterminated quote ends at the line break, so subsequent records are unaffected.
    """
    lines_df = (
        _read_multiline_records(spark, path, dialect)
        if dialect.multi_line
        else _read_single_line_records(spark, path)
    )
    parsed_df = parse_csv_lines(lines_df, schema, dialect, reasons)
    return parsed_df.select(
        *schema.names, when(isnotnull("reason"), col("line")).alias("line"), "reason"
    )


def parse_csv_lines(
    lines_df: DataFrame,
    schema: StructType,
    dialect: CsvDialect = STANDARD_CSV,
    reasons: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and validate a DataFrame with one complete CSV record per `line`. See `read_csv_records`."""
    record = from_csv(
        "line",
        StructType([*schema.fields, _CORRUPT_RECORD_FIELD]).simpleString(),
        dialect.options(),
    )
    records_df = compute_once(lines_df, _record=record).select(
        *lines_df.columns, "_record.*"
    )
    validated_df = _add_reject_reason(records_df, schema, dialect, reasons or {}).drop(
        _CORRUPT_RECORD_FIELD.name
    )
    line = col("line")
    complete_fields_pattern = (
        rf"(?:{_build_field_pattern(dialect)}{re.escape(dialect.separator)})*+"
    )
    has_open_quote = line.contains('"') & line.rlike(
        rf"\A{complete_fields_pattern}{_OPEN_QUOTE_PATTERN}\z"
    )
    reason = (
        when(line == "", SKIPPED)
        .when(has_open_quote, "open_quote")
        .otherwise(col("reason"))
    )
    return validated_df.withColumn("reason", reason)


def _read_single_line_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line")
    )


def _read_multiline_records(
    spark: SparkSession, path: str | list[str], dialect: CsvDialect
) -> DataFrame:
    """Read raw records without line terminators, using a mismatched schema to fill the corrupt record column."""
    framing_options = {
        "lineSep": "\n",
        "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE",
        "recursiveFileLookup": "true",
    }
    reader = spark.read.options(**dialect.options(), **framing_options)
    raw_df = reader.csv(path, f"flag boolean, {_CORRUPT_RECORD_FIELD.name} string")
    raw_text = coalesce(
        _CORRUPT_RECORD_FIELD.name, col("flag").cast("string"), lit(dialect.null_token)
    )
    return raw_df.select(
        explode(_split_merged_records(raw_text, dialect)).alias("line")
    )


def _split_merged_records(raw_text: Column, dialect: CsvDialect) -> Column:
    """Split records that Spark parsed as one. A record spans multiple lines only if its quotes are balanced."""
    record_pattern = rf"{_build_field_pattern(dialect)}(?:{re.escape(dialect.separator)}{_build_field_pattern(dialect)})*+"
    records = regexp_extract_all(
        concat(raw_text, lit("\n")), lit(rf"({record_pattern}|[^\n]*?)\r?\n"), 1
    )
    return when(raw_text.contains("\n"), records).otherwise(array(raw_text))


def _build_field_pattern(dialect: CsvDialect) -> str:
    return rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!")(?:(?!{re.escape(dialect.separator)}|\r\n)[^\n])*+)'


def _add_reject_reason(
    records_df: DataFrame,
    schema: StructType,
    dialect: CsvDialect,
    reasons: Mapping[str, str],
) -> DataFrame:
    """Reparse records flagged as corrupt with an all-string schema to determine the reject reason, if any."""
    corrupt_record = col(_CORRUPT_RECORD_FIELD.name)
    string_schema = StructType(
        [
            *(StructField(name, StringType()) for name in schema.names),
            _CORRUPT_RECORD_FIELD,
        ]
    )
    reparsed_df = compute_once(
        records_df,
        _written=from_csv(
            corrupt_record, string_schema.simpleString(), dialect.options()
        ),
    )

    raw_fields = col("_written")
    reason = when(corrupt_record == dialect.header(schema), SKIPPED).when(
        raw_fields[_CORRUPT_RECORD_FIELD.name].isNotNull(), "field_count"
    )
    for field in schema:
        if not isinstance(field.dataType, StringType):
            is_unparseable = (raw_fields[field.name] != "") & isnull(field.name)
            reason = reason.when(
                is_unparseable, reasons.get(field.name, f"bad_{field.name}")
            )
    return reparsed_df.withColumn("reason", reason).drop("_written")
