"""Tests for star schema maintenance jobs: incremental refresh, reload preview, user erasure and export."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from starmill.plans import star
from starmill.plans.erasure import user_erasure
from starmill.plans.fact_updates import fact_scope_refresh
from starmill.plans.star import STAR_TABLES, StarSources
from starmill.plans.star_preview import star_reload_preview
from starmill.plans.star_refresh import star_incremental_refresh
from starmill.plans.table_loads import review_fact_load, user_dimension_load
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_tables
from tests.support import assert_same_rows, to_multiset, frame, select

GENERATED_IDS = ("location_id", "schedule_id", "category_id", "attribute_id", "year_id")
POST_CHANGE_QUERIES = {
    "businesses": "FROM current_businesses",
    "reviews": "FROM current_reviews",
}


@pytest.fixture(scope="module")
def sources(spark, awkward_dir) -> StarSources:
    return StarSources.from_folder(spark, awkward_dir)


@pytest.fixture(scope="module")
def logs(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "business_changes", "review_changes")


def read_resolved_tables(warehouse: Warehouse) -> dict[str, Counter]:
    """Return each table's rows as a multiset, with referenced dimensions joined and surrogate keys removed."""
    tables = {name: warehouse.read(name) for name in STAR_TABLES}
    business_location_df = tables["business"].join(tables["location"], "location_id")
    tables["business"] = business_location_df.join(tables["schedule"], "schedule_id")
    tables["businessCategories"] = tables["businessCategories"].join(
        tables["categories"], "category_id"
    )
    tables["review"] = tables["review"].selectExpr(
        "IF(is_tip, NULL, review_id)", "* EXCEPT (review_id)"
    )
    return {name: to_multiset(df.drop(*GENERATED_IDS)) for name, df in tables.items()}


def test_preview_and_refresh_handle_empty_star_schema(spark, empty_dir, warehouse):
    assert_same_rows(
        star_reload_preview(spark, empty_dir, warehouse),
        [(name, *[0] * 6) for name in STAR_TABLES],
    )
    assert star_incremental_refresh(spark, empty_dir, warehouse).isEmpty()
