"""Streaming jobs that maintain running totals. Each micro-batch is aggregated and merged into the stored totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, try_divide, when
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.measures import total
from starmill.functions.times import hour_start
from starmill.operators.calendar import with_year_and_month
from starmill.operators.changes import CHANGE_ORDER, is_delete, latest_per_key
from starmill.operators.feeds import align_to_schema, semi_join
from starmill.operators.frames import union_all
from starmill.plans.ingest import parse_checkin_lines, materialize_parsed_records
from starmill.plans.scope import explode_checkins
from starmill.runtime import materialize
from starmill.schemas import CHANGE_SCHEMA, REVIEW_CHANGE_SCHEMA
from starmill.sinks.increments import KeyedTable
from starmill.sinks.warehouse import Warehouse
from starmill.sources.records import filter_rejected_records, filter_valid_records
from starmill.sources.tables import read_table, read_tables
from starmill.streaming.batches import MicroBatch, batch_writer, deduplicate_stream
from starmill.streaming.replay import replay_into

CHECKIN_REJECTS = "checkin_months_rejected"
RATING_LEDGER = "rating_ledger"


def checkin_months(warehouse: Warehouse) -> KeyedTable:
    """Return the table of check-in counts per business, year and month."""
    keys = ["business_id", "year", "month"]

    def sum_checkins(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("n_checkins").alias("n_checkins"))

    return KeyedTable(warehouse, "checkin_months", keys, sum_checkins)


def checkin_months_writer(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that adds check-ins from JSON `line`s to `checkin_months` and quarantines invalid lines."""
    table = checkin_months(warehouse)

    def build_checkin_rows(parsed: DataFrame) -> DataFrame:
        return with_year_and_month(
            explode_checkins(filter_valid_records(parsed))
        ).withColumn("n_checkins", lit(1))

    def process_batch(batch: MicroBatch) -> None:
        parsed = materialize_parsed_records(batch.rows)
        batch.append(CHECKIN_REJECTS, filter_rejected_records(parsed))
        batch.upsert(table, build_checkin_rows(parsed))

    stream = parse_checkin_lines(lines)
    warehouse.ensure(table.name, table.fold(build_checkin_rows(stream)).schema)
    return batch_writer(stream, warehouse, table.name, process_batch)


def stream_checkin_months(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the check-in feed into `checkin_months`. Late-arriving check-ins count toward their event-time month."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, "checkin_lines").select("line")
    table = checkin_months(warehouse)
    replay_into(warehouse, table.name, checkin_months_writer, lines, file_format="text")
    return table.read()


def get_business_ratings_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of review count, rating count and star sum per reviewed business."""

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return (
            deltas.where("business_id IS NOT NULL")
            .groupBy("business_id")
            .agg(
                *(
                    total(name).alias(name)
                    for name in ("n_reviews", "n_ratings", "star_sum")
                )
            )
            .where("n_reviews != 0 OR n_ratings != 0 OR star_sum != 0")
        )

    return KeyedTable(warehouse, "rating_totals", ["business_id"], sum_deltas)


def rating_ledger(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding each review's latest change, with its current business and stars."""
    return KeyedTable(
        warehouse,
        RATING_LEDGER,
        ["review_id"],
        partial(latest_per_key, keys=["review_id"]),
    )


def initialize_rating_totals(reviews: DataFrame, warehouse: Warehouse) -> None:
    """Write the initial totals per business, then the ledger that records each review's contribution."""
    entries = _build_ledger_entries(
        align_to_schema(reviews, REVIEW_CHANGE_SCHEMA).withColumn("op", lit("insert"))
    )
    get_business_ratings_table(warehouse).replace(
        _compute_rating_deltas(entries.withColumn("sign", lit(1)))
    )
    rating_ledger(warehouse).replace(entries)


def rating_totals_writer(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that incrementally updates `rating_totals` from a stream of review changes.

    A change that is newer than its review's ledger entry retracts that entry's contribution and adds its
    own, so totals are never recomputed. Each batch reads only the ledger buckets that contain its reviews.
    """
    ledger = rating_ledger(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        effective_changes = materialize(
            _get_effective_changes(ledger.read_buckets_of(batch.rows), batch.rows)
        )
        signed_entries = effective_changes.selectExpr(
            "stack(2, -1, old, 1, new) AS (sign, entry)"
        ).select("sign", "entry.*")
        batch.upsert(
            get_business_ratings_table(warehouse),
            _compute_rating_deltas(signed_entries),
        )
        # Write the ledger last so that a retry derives the same changes from the previous ledger state.
        batch.upsert(ledger, effective_changes.select("review_id", "new.*"))

    return batch_writer(
        _build_ledger_entries(changes), warehouse, ledger.name, process_batch
    )


def _build_ledger_entries(changes: DataFrame) -> DataFrame:
    """Convert changes to ledger entries. Deletes get a null `business_id`, which excludes them from the totals."""
    business_id = when(~is_delete(), col("business_id")).alias("business_id")
    return changes.select("review_id", *CHANGE_ORDER, business_id, "stars")


def _get_effective_changes(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each review's latest ledger entry (`old`), if any, and the newer entry (`new`) that supersedes it."""
    entry = struct(*CHANGE_ORDER, "business_id", "stars")
    existing = semi_join(ledger, entries.select("review_id").distinct(), "review_id")
    return (
        union_all(
            [
                existing.select("review_id", entry.alias("old")),
                entries.select("review_id", entry.alias("new")),
            ]
        )
        .groupBy("review_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .where("old IS NULL OR new > old")
    )


def _compute_rating_deltas(signed_entries: DataFrame) -> DataFrame:
    """Convert signed ledger entries to deltas for the business totals. A `sign` of -1 retracts an entry."""
    return signed_entries.selectExpr(
        "business_id",
        "sign AS n_reviews",
        "IF(stars IS NULL, 0, sign) AS n_ratings",
        "sign * CAST(stars AS BIGINT) AS star_sum",
    )


def stream_rating_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the review change log into running totals, and return each business's review count and mean stars."""
    warehouse = warehouse or Warehouse.scratch(spark)
    reviews, changes = read_tables(spark, data_dir, "reviews", "review_changes")
    if not warehouse.exists(RATING_LEDGER):
        initialize_rating_totals(reviews, warehouse)
    replay_into(warehouse, RATING_LEDGER, rating_totals_writer, changes.drop("text"))
    totals = get_business_ratings_table(warehouse).read()
    return totals.select(
        "business_id",
        "n_reviews",
        try_divide("star_sum", "n_ratings").alias("avg_stars"),
    )


def change_lateness(warehouse: Warehouse) -> KeyedTable:
    """Return the table of total and late change counts and the latest arrival time, per event-time hour and op."""

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_changes", "n_late"))
        return df.groupBy("hour_start", "op").agg(
            *sums, F.max("last_received_at").alias("last_received_at")
        )

    return KeyedTable(
        warehouse, "change_lateness", ["hour_start", "op"], aggregate_hourly
    )


def change_lateness_writer(
    changes: DataFrame, warehouse: Warehouse, late_after_hours: int = 24
) -> DataStreamWriter:
    """Build a writer that deduplicates redelivered changes and counts each change once in `change_lateness`."""
    is_late = expr(f"received_at > changed_at + INTERVAL {late_after_hours} HOURS")
    arrivals = changes.select(
        "change_id",
        hour_start("changed_at").alias("hour_start"),
        "op",
        lit(1).cast("long").alias("n_changes"),
        is_late.cast("long").alias("n_late"),
        col("received_at").alias("last_received_at"),
    )
    deduplicated = deduplicate_stream(arrivals).drop("change_id")
    table = change_lateness(warehouse)
    warehouse.ensure(table.name, deduplicated.schema)
    return batch_writer(
        deduplicated,
        warehouse,
        table.name,
        lambda batch: batch.upsert(table, batch.rows),
    )


def stream_change_lateness(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the review change log into `change_lateness`, which tracks feed lag.

    For each hour and op, count all changes and those received more than a day after their event time.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    changes = read_table(spark, data_dir, "review_changes").select(*CHANGE_SCHEMA.names)
    table = change_lateness(warehouse)
    replay_into(warehouse, table.name, change_lateness_writer, changes)
    return table.read()
