"""Tests for streaming jobs: multiple micro-batches, checkpoint recovery and idempotent batch replay."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from starmill.catalog import load_reference_sql
from starmill.operators.feeds import align_to_schema
from starmill.schemas import REVIEW_CHANGE_SCHEMA
from starmill.sources.tables import read_table
from starmill.streaming import batches, dimensions, facts, replay, totals
from tests.support import assert_same_rows, assert_same_table, frame, run_sql, select


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Crash and restart the stream once, after its second micro-batch is written but before Spark commits it."""
    crashes = []
    run_until_caught_up = replay.run_until_caught_up

    def make_crashing_writer(stream, warehouse, table, apply):
        def apply_and_crash(batch):
            apply(batch)
            if batch.number == 1 and not crashes:
                crashes.append(table)
                raise ConnectionError

        return batches.batch_writer(stream, warehouse, table, apply_and_crash)

    def run_with_restart(writer):
        try:
            run_until_caught_up(writer)
        except StreamingQueryException:
            run_until_caught_up(writer)

    for module in (dimensions, facts, totals):
        monkeypatch.setattr(module, "batch_writer", make_crashing_writer)
    monkeypatch.setattr(replay, "run_until_caught_up", run_with_restart)
    yield
    assert len(crashes) == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (facts.stream_tip_dedup, "distinct_tips"),
        (totals.stream_checkin_months, "checkin_months"),
        (totals.stream_rating_totals, "rating_totals"),
        (totals.stream_change_lateness, "change_lateness"),
        (dimensions.stream_business_current, "business_current"),
    ],
)
def test_replayed_batch_is_applied_exactly_once(
    spark, awkward_dir, warehouse, crash_after_second_batch, job, table
):
    expected = run_sql(awkward_dir, load_reference_sql(job))
    assert_same_table(job(spark, awkward_dir, warehouse), expected)
    stored_columns = [name for name in expected.column_names if name != "avg_stars"]
    assert_same_rows(
        warehouse.read(table).select(stored_columns), expected.select(stored_columns)
    )


def test_replay_into_same_warehouse_is_idempotent(spark, awkward_dir, warehouse):
    first_result = totals.stream_checkin_months(spark, awkward_dir, warehouse).toArrow()
    assert_same_rows(
        totals.stream_checkin_months(spark, awkward_dir, warehouse), first_result
    )


def test_single_row_batches_keep_one_row_per_key_and_read_one_bucket(
    spark, warehouse, tmp_path
):
    reviews = spark.range(40_001).selectExpr(
        "string(id) AS review_id", "string(id div 2) AS business_id", "3 AS stars"
    )
    totals.initialize_rating_totals(reviews, warehouse)
    input_dir = str(tmp_path / "inbox")
    for change_id, change in enumerate(
        [("delete", "40000", None), ("update", "0", "1"), ("insert", "new", "1")]
    ):
        schema = "change_id long, changed_at timestamp_ntz, op string, review_id string, business_id string"
        df = align_to_schema(
            frame(spark, schema, [(change_id, dt.datetime(2025, 1, 1), *change)]),
            REVIEW_CHANGE_SCHEMA,
        )
        assert (
            len(totals.rating_ledger(warehouse).read_buckets_of(df).inputFiles()) == 1
        )
        df.coalesce(1).write.parquet(input_dir, "append")
    change_stream = (
        spark.readStream.schema(REVIEW_CHANGE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    replay.run_until_caught_up(totals.rating_totals_writer(change_stream, warehouse))

    expected = [
        ("0", 1, 1, 3),
        ("1", 4, 2, 6),
        *((str(business_id), 2, 2, 6) for business_id in range(2, 20_000)),
    ]
    assert_same_rows(warehouse.read("rating_totals"), expected)
    assert warehouse.read(totals.RATING_LEDGER).count() == 40_002


def test_streamed_facts_are_written_once_with_unique_ids(
    spark, awkward_dir, crash_after_second_batch, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    fact_df = facts.stream_review_fact(spark, awkward_dir)
    assert fact_df.select("review_id").dropna().distinct().count() == fact_df.count()
    without_tip_ids = fact_df.selectExpr(
        "IF(is_tip, NULL, review_id)", *fact_df.columns[1:]
    )
    assert_same_rows(
        without_tip_ids,
        select(
            awkward_dir, "SELECT * FROM feedback SEMI JOIN kept USING (business_id)"
        ),
    )


def test_category_stream_assigns_unique_ids_and_preserves_existing_ids(
    spark, medium_dir, crash_after_second_batch
):
    dimension_df = dimensions.stream_category_keys(spark, medium_dir)
    initial_rows = select(
        medium_dir,
        "SELECT name, row_number() OVER (ORDER BY name) FROM food_pieces GROUP BY name",
    )
    streamed_names_sql = (
        "SELECT unnest(string_split(categories, ', ')) FROM changed_food"
    )
    new_rows = select(
        medium_dir, f"{streamed_names_sql} EXCEPT SELECT name FROM food_pieces"
    )
    assert new_rows
    assert_same_rows(dimension_df.where("NOT is_new").drop("is_new"), initial_rows)
    assert_same_rows(dimension_df.where("is_new").select("name"), new_rows)
    assert_same_rows(
        dimension_df.select("category_id"),
        spark.range(1, len(initial_rows) + len(new_rows) + 1),
    )


@pytest.mark.parametrize(
    "job", [facts.stream_review_fact, dimensions.stream_category_keys]
)
def test_empty_feed_produces_empty_table(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_counts_and_rejected_records_are_written_as_each_file_arrives(
    spark, warehouse, tmp_path
):
    # Both lines are synthetic test data.
    valid_line = '{"business_id": "b", "date": "2019-05-01 10:00:00"}'
    truncated_line = '{"business_id": "b", "da'
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_count in (1, 2):
        (input_dir / f"{file_count}.json").write_text(
            f"{valid_line}\n\n{truncated_line}\n"
        )
        line_stream = spark.readStream.text(str(input_dir)).toDF("line")
        replay.run_until_caught_up(totals.checkin_months_writer(line_stream, warehouse))
        assert_same_rows(warehouse.read("checkin_months"), [("b", 2019, 5, file_count)])
        assert_same_rows(
            warehouse.read(totals.CHECKIN_REJECTS),
            [("not_an_object", truncated_line)] * file_count,
        )


def test_replay_delivers_each_row_exactly_once_across_two_runs(
    spark, small_dir, tmp_path
):
    tips_df = read_table(spark, small_dir, "tips")
    runs = []

    def make_recording_writer(stream):
        runs.append({})
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: runs[-1].update({batch_id: df.collect()})
        )
        return writer.option("checkpointLocation", str(tmp_path))

    replay.replay(make_recording_writer, tips_df)
    assert [list(run) for run in runs] == [[0, 1], [2]]
    assert_same_rows(
        [tuple(row) for run in runs for rows in run.values() for row in rows], tips_df
    )
