"""Ingestion jobs for the three file feeds: businesses and check-ins as JSON Lines, and tips as CSV.

Invalid records never fail a job. They are written to a quarantine table with their raw text and a reason.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from starmill.functions.times import split_timestamps, stamp_date
from starmill.operators.frames import union_all
from starmill.operators.nested import scalars
from starmill.runtime import (
    materialize,
    run_with_metrics,
    log_metrics,
    run_concurrently,
)
from starmill.schemas import BUSINESS_SCHEMA, CHECKIN_SCHEMA, LINE_SCHEMA, TIP_SCHEMA
from starmill.sinks.target import replace_tables
from starmill.sinks.warehouse import Warehouse
from starmill.sources.csv_files import (
    STANDARD_CSV,
    CsvDialect,
    parse_csv_lines,
    read_csv_records,
)
from starmill.sources.deliveries import restore_csv_files, restore_json_files
from starmill.sources.json_inference import read_json_with_inferred_schema
from starmill.sources.json_lines import discover_schema, parse_json_lines, read_lines
from starmill.sources.records import (
    SKIPPED,
    filter_rejected_records,
    filter_valid_records,
)
from starmill.sources.tables import read_table_repartitioned, read_table

JSON_FEEDS = ("business_lines", "checkin_lines")
TIP_REJECT_REASONS = {"compliment_count": "bad_count", "date": "bad_date"}


def parse_business_lines(lines: DataFrame) -> DataFrame:
    return parse_json_lines(lines, BUSINESS_SCHEMA, "business_id")


def parse_checkin_lines(lines: DataFrame) -> DataFrame:
    return parse_json_lines(lines, CHECKIN_SCHEMA, "business_id", strings_only=["date"])


def read_business_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return materialize_parsed_records(parse_business_lines(read_lines(spark, path)))


def read_checkin_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return materialize_parsed_records(parse_checkin_lines(read_lines(spark, path)))


def read_tip_files(
    spark: SparkSession, path: str | list[str], dialect: CsvDialect = STANDARD_CSV
) -> DataFrame:
    return materialize_parsed_records(
        read_csv_records(spark, path, TIP_SCHEMA, dialect, TIP_REJECT_REASONS)
    )


def materialize_parsed_records(parsed: DataFrame) -> DataFrame:
    """Materialize parsed records for the load and quarantine writes. Only rejected records keep their raw text."""
    records = parsed.where(~col("reason").eqNullSafe(SKIPPED))
    return materialize(
        records.withColumn("line", when(isnotnull("reason"), col("line")))
    )


def business_json_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest a business export. Lines that are not JSON objects with an id go to `business_quarantine`.

    A type mismatch nulls only the affected field. Duplicate lines and ids are preserved.

    Valid records are stored in full in `business_export` and returned as a flattened view.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed = read_business_files(
        spark, restore_json_files(read_table(spark, data_dir, "business_lines"))
    )
    replace_tables(
        warehouse,
        {
            "business_quarantine": filter_rejected_records(parsed),
            "business_export": filter_valid_records(parsed),
        },
    )
    nested_fields = (
        "attributes.WiFi AS wifi",
        "attributes.BusinessParking AS business_parking",
        "hours.Monday AS monday",
    )
    return (
        warehouse.read("business_export")
        .selectExpr("*", *nested_fields)
        .drop("attributes", "hours")
    )


def checkin_json_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest a check-in batch and count the valid entries in each delimited timestamp list.

    Each valid record is returned with its original list, entry count (`n_pieces`) and valid entry count
    (`n_valid`). Rejected lines go to `checkin_quarantine`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed = read_checkin_files(
        spark, restore_json_files(read_table(spark, data_dir, "checkin_lines"))
    )
    warehouse.replace("checkin_quarantine", filter_rejected_records(parsed))
    checkins = filter_valid_records(parsed).withColumn(
        "pieces", coalesce(split_timestamps("date"), array())
    )
    valid_timestamps = F.filter(
        "pieces", lambda timestamp: stamp_date(timestamp).isNotNull()
    )
    return checkins.select(
        *CHECKIN_SCHEMA.names,
        size("pieces").cast("long").alias("n_pieces"),
        size(valid_timestamps).cast("long").alias("n_valid"),
    )


def tip_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    dialect: CsvDialect = STANDARD_CSV,
) -> DataFrame:
    """Ingest a tip batch and return one row per record. Malformed records are also written to `tip_quarantine`.

    `damaged` flags records with an unparseable value or a field count other than five. Parseable values are kept.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed = read_tip_files(
        spark,
        restore_csv_files(
            read_table(spark, data_dir, "tip_lines"), TIP_SCHEMA, dialect
        ),
        dialect,
    )
    warehouse.replace("tip_quarantine", filter_rejected_records(parsed))
    return parsed.select(*TIP_SCHEMA.names, isnotnull("reason").alias("damaged"))


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each key and type in the two JSON feeds to identify rare keys and type conflicts."""
    feeds = (
        read_table_repartitioned(spark, data_dir, name).select(
            lit(name).alias("source"), "line"
        )
        for name in JSON_FEEDS
    )
    return discover_schema(union_all(feeds), "source")


def json_inferred_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the two JSON feeds with inferred schemas and return one row per non-null scalar value.

    Each feed is written to `<feed>_inferred`. Lines that are not JSON objects go to `<feed>_rejected`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def load_feed(feed: str) -> DataFrame:
        records, rejected = read_json_with_inferred_schema(
            spark, restore_json_files(read_table(spark, data_dir, feed))
        )
        if "business_id" not in map(str.lower, records.columns):
            records = records.withColumn("business_id", lit(None).cast("string"))
        replace_tables(
            warehouse, {f"{feed}_rejected": rejected, f"{feed}_inferred": records}
        )
        stored = warehouse.read(f"{feed}_inferred")
        nested = stored.select(
            col("business_id").cast("string"), struct("*").alias("record")
        )
        return nested.select(
            lit(feed).alias("source"),
            "business_id",
            inline(scalars(nested.record, stored.schema)),
        )

    values = union_all(
        run_concurrently(spark, *(partial(load_feed, feed) for feed in JSON_FEEDS))
    )
    return values.where("text_value IS NOT NULL OR number_value IS NOT NULL")


def feed_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the rejected lines of all three feeds, with source location and reason, for upstream correction.

    Rejected lines are written to `quarantine`. Per-file counts of valid, skipped and rejected records are
    written to `delivery_report`, and their totals are logged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    parsers = {
        "business_lines": _validate_json_lines,
        "checkin_lines": _validate_json_lines,
        "tip_lines": lambda lines: parse_csv_lines(
            lines, TIP_SCHEMA, reasons=TIP_REJECT_REASONS
        ),
    }
    is_rejected = col("reason") != SKIPPED
    validation_results = materialize(
        union_all(
            parse(read_table(spark, data_dir, name)).select(
                lit(name).alias("source"), *LINE_SCHEMA.names, "reason"
            )
            for name, parse in parsers.items()
        ).withColumn("line", when(is_rejected, col("line")))
    )
    count_conditions = {
        "n_good": isnull("reason"),
        "n_skipped": ~is_rejected,
        "n_bad": is_rejected,
    }
    file_counts = validation_results.groupBy("source", "file_name").agg(
        *(count_if(c).alias(name) for name, c in count_conditions.items())
    )
    quarantine = filter_rejected_records(
        validation_results, "source", "line_id", "file_name"
    )
    _, totals = run_with_metrics(
        file_counts,
        lambda df: replace_tables(
            warehouse, {"delivery_report": df, "quarantine": quarantine}
        ),
        **{name: F.sum(name) for name in count_conditions},
    )
    log_metrics("delivery_report", **totals)
    return warehouse.read("quarantine")


def _validate_json_lines(lines: DataFrame) -> DataFrame:
    return parse_json_lines(lines, BUSINESS_SCHEMA[:1], "business_id")
