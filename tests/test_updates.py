"""Tests for the persisted output and idempotency of incremental jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmill.catalog import load_reference_sql
from starmill.plans import dimension_updates, fact_updates, table_loads
from starmill.plans.star_extensions import business_lifecycle_snapshot
from starmill.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, select, to_tuples, write_tables


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (dimension_updates.business_upsert, "business_directory"),
        (dimension_updates.location_dimension_extend, "location"),
        (dimension_updates.category_bridge_refresh, "businessCategories"),
        (fact_updates.review_fact_merge, "review_fact"),
        (fact_updates.review_partition_refresh, "reviews_by_month"),
        (fact_updates.month_table_increment, "month"),
        (fact_updates.tip_append_new, "tips"),
        (fact_updates.fact_scope_refresh, "review"),
    ],
)
def test_incremental_job_is_idempotent(spark, awkward_dir, warehouse, job, table):
    job(spark, awkward_dir, warehouse)
    first_run_df = warehouse.read(table)
    job(spark, awkward_dir, warehouse)
    assert_same_rows(warehouse.read(table), first_run_df)


def test_location_dimension_extend_preserves_existing_surrogate_keys(
    spark, awkward_dir, warehouse
):
    initial_df = table_loads.location_dimension_load(spark, awkward_dir, warehouse)
    extended_df = dimension_updates.location_dimension_extend(
        spark, awkward_dir, warehouse
    )
    assert_same_rows(extended_df.where("NOT is_new").drop("is_new"), initial_df)
    assert (
        extended_df.where("is_new").agg(F.min("location_id")).first()[0]
        == initial_df.count() + 1
    )


def test_category_bridge_refresh_matches_full_rebuild(spark, medium_dir, warehouse):
    table_loads.category_bridge_load(spark, medium_dir, warehouse)
    initial_categories = set(to_tuples(warehouse.read("categories")))
    dimension_updates.category_bridge_refresh(spark, medium_dir, warehouse)

    assert initial_categories < set(to_tuples(warehouse.read("categories")))
    bridge_df = (
        warehouse.read("businessCategories")
        .join(warehouse.read("categories"), "category_id")
        .drop("category_id")
    )
    expected = select(
        medium_dir,
        "SELECT business_id, unnest(string_split(categories, ', ')) FROM current_food",
    )
    assert_same_rows(bridge_df, expected)


def test_fact_scope_refresh_matches_full_reload(spark, awkward_dir, warehouse):
    fact_updates.fact_scope_refresh(spark, awkward_dir, warehouse)
    location_predicate = (
        "COLUMNS('latitude|longitude|state|city|postal_code|address') IS NOT NULL"
    )
    in_scope_ids_sql = (
        f"SELECT business_id FROM current_food WHERE {location_predicate}"
    )
    full_reload_sql = (
        f"SELECT * FROM keyed_feedback WHERE business_id IN ({in_scope_ids_sql})"
    )
    assert_same_rows(warehouse.read("review"), select(awkward_dir, full_reload_sql))


def test_new_tips_are_appended_without_rewriting_existing_files(
    spark, awkward_dir, warehouse
):
    existing_df = warehouse.replace("tips", read_table(spark, awkward_dir, "tips"))
    appended_df = fact_updates.tip_append_new(spark, awkward_dir, warehouse)
    assert set(existing_df.inputFiles()) < set(warehouse.read("tips").inputFiles())
    assert_same_rows(warehouse.read("tips"), existing_df.unionByName(appended_df))


def test_overlapping_and_interrupted_batches_ingest_each_file_once(
    spark, awkward_dir, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    table_loads.checkin_calendar_load(spark, awkward_dir, warehouse)
    lines_df = read_table(spark, awkward_dir, "checkin_lines")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(fact_updates, "replace_keys", raise_connection_error)
        fact_updates.ingest_checkin_batch(warehouse, lines_df)
    fact_updates.ingest_checkin_batch(warehouse, lines_df.where("file_name = 'file-0'"))
    fact_updates.ingest_checkin_batch(warehouse, lines_df)

    month_df = warehouse.read("month")
    assert_same_rows(
        month_df,
        run_sql(awkward_dir, load_reference_sql(fact_updates.month_table_increment)),
    )
    assert_same_rows(
        warehouse.read("year"), month_df.select("business_id", "year", "year_id")
    )
    assert_same_rows(
        warehouse.read(fact_updates.CHECKIN_FILES_TABLE), [("file-0",), ("file-1",)]
    )


def test_months_with_review_changes_are_reported_as_touched_on_rerun(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        months_df = fact_updates.review_partition_refresh(spark, awkward_dir, warehouse)
    from_clause = "current_reviews SEMI JOIN review_changes USING (review_id)"
    expected = select(
        awkward_dir,
        f"SELECT DISTINCT coalesce(strftime(date, '%Y-%m'), 'unknown') FROM {from_clause}",
    )
    assert expected
    assert_same_rows(months_df.where("touched").select("month"), expected)


def test_lifecycle_snapshot_ignores_far_future_outlier(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["tips"].append({"business_id": "b69", "date": dt.date(2204, 3, 1)})
    outlier_dir = write_tables(tmp_path, **tables)
    assert_same_rows(
        business_lifecycle_snapshot(spark, outlier_dir),
        business_lifecycle_snapshot(spark, awkward_dir),
    )
    historical_df = business_lifecycle_snapshot(spark, outlier_dir, as_of="2010-01-01")
    assert_same_rows(
        historical_df.select("status").distinct(), [("dormant",), ("never_active",)]
    )
