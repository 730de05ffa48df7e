"""Tests for the full star schema load: output, validation, metrics and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starmill.plans import table_loads
from starmill.plans.star import STAR_TABLES, StarSources
from starmill.plans.views import checkin_events
from starmill.sinks.warehouse import Warehouse
from tests.support import assert_same_rows, frame, select


@pytest.fixture(scope="module")
def sources(spark, awkward_dir) -> StarSources:
    return StarSources.from_folder(spark, awkward_dir)


def assert_same_star(actual: Warehouse, expected: Warehouse) -> None:
    for table in STAR_TABLES:
        assert_same_rows(actual.read(table), expected.read(table))


def test_user_load_fails_before_writing_if_required_column_is_missing(
    spark, small_dir, tmp_path, warehouse
):
    users = pq.read_table(f"{small_dir}/site_users.parquet")
    pq.write_table(users.drop_columns("fans"), tmp_path / "site_users.parquet")
    with pytest.raises(ValueError, match="fans"):
        table_loads.user_dimension_load(spark, str(tmp_path), warehouse)
    assert not Path(warehouse.root).exists()


def test_table_loads_report_dropped_record_metrics(spark, awkward_dir, reported):
    def count_rows(from_clause: str) -> int:
        return select(awkward_dir, f"SELECT count(*) FROM {from_clause}")[0][0]

    fact_df = table_loads.review_fact_load(spark, awkward_dir)
    assert reported("review") == {
        "rows_before": count_rows("feedback"),
        "rows_after": fact_df.count(),
    }

    invalid_count = count_rows(
        "(SELECT unnest(string_split(date, ', ')) FROM checkins)"
    ) - count_rows("stamps")
    table_loads.checkin_calendar_load(spark, awkward_dir)
    assert reported("month") == {"invalid_pieces": invalid_count}
    checkin_events(spark, awkward_dir)
    assert reported("check-in events") == {"dropped_pieces": invalid_count}

    malformed_count = count_rows(
        "attribute_texts SEMI JOIN food USING (business_id)"
        " WHERE attribute IN ('BusinessParking', 'Ambience', 'GoodForMeal') AND text <> 'None' AND text NOT LIKE '{%}'"
    )
    table_loads.business_attributes_load(spark, awkward_dir)
    assert reported("attributes") == {"unreadable_dictionaries": malformed_count}
