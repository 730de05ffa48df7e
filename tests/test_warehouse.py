"""Tests for publishing, merging, upserting and compacting Parquet tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmill.sinks.increments import KeyedTable, compact_small_writes
from starmill.sinks.merge import merge_changes, replace_keys
from starmill.sinks.target import replace_tables
from starmill.sinks.types import UnsupportedColumnError
from starmill.sinks.warehouse import Warehouse, partition_of
from tests.support import assert_same_rows, failing, frame, settings

RECORDS = [(1, "jan"), (2, "feb"), (3, "mar"), (4, "mar")]


def records(spark, rows=RECORDS):
    return frame(spark, "id long, month string", rows)


def log(spark, *rows):
    return frame(
        spark,
        "change_id long, changed_at long, op string, id long, month string",
        list(rows),
    )


def files(warehouse, table):
    return set(warehouse.read(table).inputFiles())


def test_replacing_table_from_itself_keeps_previous_snapshot_readable(spark, warehouse):
    snapshot_df = warehouse.replace("t", records(spark))
    warehouse.replace("t", snapshot_df.where("id = 1"))
    assert_same_rows(warehouse.read("t"), RECORDS[:1])
    assert_same_rows(snapshot_df, RECORDS)


def test_reading_missing_table_raises_and_ensure_creates_empty_table(spark, warehouse):
    with pytest.raises(LookupError, match="no table t"):
        warehouse.read("t")
    warehouse.ensure("t", records(spark).schema)
    assert warehouse.read("t").columns == ["id", "month"]
    assert warehouse.read("t").isEmpty()


def test_replace_tables_rolls_back_if_any_write_fails(spark, warehouse):
    warehouse.replace("first", records(spark))
    with pytest.raises(PySparkException):
        replace_tables(
            warehouse, {"first": records(spark, []), "second": failing(records(spark))}
        )
    assert_same_rows(warehouse.read("first"), RECORDS)
    assert not warehouse.exists("second")
    assert len(list(Path(warehouse.root, "first", "data").iterdir())) == 1


def test_replace_tables_rejects_unsupported_column_before_writing(spark, warehouse):
    with pytest.raises(UnsupportedColumnError, match="untyped"):
        replace_tables(
            warehouse,
            {"first": records(spark), "second": spark.sql("SELECT NULL AS untyped")},
        )
    assert not Path(warehouse.root).exists()


def test_publish_fails_on_concurrent_write_conflict(spark, warehouse):
    staged_write = warehouse.stage("t", records(spark, []))
    concurrent_writer = Warehouse(spark, warehouse.root)
    for _ in range(2):
        concurrent_writer.replace("t", records(spark))
    concurrent_writer.drop_superseded()
    with pytest.raises(FileExistsError):
        warehouse.publish(staged_write)
    assert_same_rows(warehouse.read("t"), RECORDS)


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("t", records(spark))
    with pytest.raises(ValueError, match="other columns"):
        warehouse.append("t", spark.range(1))


def test_drop_superseded_removes_only_dirs_written_by_same_instance(spark, warehouse):
    Warehouse(spark, warehouse.root).replace("t", records(spark))
    existing_paths = warehouse.version("t").paths
    for _ in range(2):
        warehouse.replace("t", records(spark))
    warehouse.drop_superseded()
    remaining_paths = {
        path.name for path in Path(warehouse.root, "t", "data").iterdir()
    }
    assert remaining_paths == {*existing_paths, *warehouse.version("t").paths}


def test_replace_keys_rewrites_only_files_with_matching_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a folder with spaces"))
    warehouse.replace("t", spark.range(0, 40, numPartitions=4))
    original_files = files(warehouse, "t")
    for unchanged_count, key in ((3, 5), (2, 15), (2, 16)):
        replace_keys(
            warehouse,
            "t",
            spark.range(key, key + 1),
            "id",
            spark.range(100 + key, 101 + key),
        )
        warehouse.drop_superseded()
        assert len(files(warehouse, "t") & original_files) == unchanged_count
    assert_same_rows(
        warehouse.read("t"), [(n + 100 if n in (5, 15, 16) else n,) for n in range(40)]
    )


@pytest.mark.parametrize("partitioned", [False, True])
def test_merge_ignores_duplicate_and_stale_changes(spark, warehouse, partitioned):
    partition_column = col("month") if partitioned else None

    def merge(changes_df):
        result = merge_changes(warehouse, "t", changes_df, "id", partition_column)
        return result.inserted, result.updated, result.deleted

    warehouse.replace("t", records(spark), partition_column)
    batch_df = log(
        spark,
        (1, 20, "update", 1, "may"),
        (2, 20, "delete", 2, None),
        (3, 20, "insert", 5, "may"),
    )
    stale_df = log(
        spark,
        (4, 10, "update", 1, "apr"),
        (5, 10, "update", 2, "apr"),
        (6, 10, "delete", 9, None),
    )
    assert [merge(df) for df in (batch_df.union(batch_df), batch_df, stale_df)] == [
        (1, 1, 1),
        (0, 0, 0),
        (0, 0, 0),
    ]
    assert_same_rows(
        warehouse.read("t"), [(1, "may"), (3, "mar"), (4, "mar"), (5, "may")]
    )

    warehouse.replace("t", records(spark), partition_column)
    assert merge(batch_df) == (1, 1, 1)


def test_merge_rewrites_only_affected_partitions_and_drops_empty_ones(spark, warehouse):
    warehouse.replace("t", records(spark), col("month"))
    original_files = files(warehouse, "t")
    result = merge_changes(
        warehouse, "t", log(spark, (1, 1, "update", 1, "mar")), "id", col("month")
    )
    assert result.rewritten == {"jan", "mar"}
    assert sorted(map(partition_of, warehouse.version("t").paths)) == ["feb", "mar"]
    assert files(warehouse, "t") & original_files == {
        file for file in original_files if "=feb/" in file
    }


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, warehouse):
    warehouse.replace("t", records(spark))
    changes_df = log(spark, (1, 1, "update", 1, "may"))
    with pytest.raises(PySparkException):
        merge_changes(warehouse, "t", changes_df, "id", admit=failing)
    assert_same_rows(warehouse.read("t"), RECORDS)
    assert merge_changes(warehouse, "t", changes_df, "id").updated == 1


def test_upsert_stores_one_row_per_key_and_rewrites_only_affected_buckets(
    spark, warehouse
):
    table = KeyedTable(
        warehouse,
        "t",
        ["key"],
        lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")),
    )

    def upsert_keys(num_keys: int) -> None:
        table.upsert(
            spark.range(num_keys).selectExpr(
                "sha1(CAST(id AS STRING)) AS key", "1 AS n"
            )
        )

    upsert_keys(5_000)
    original_files = files(warehouse, "t")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        for _ in range(3):
            upsert_keys(2)
    assert len(original_files) == 8 and len(original_files & files(warehouse, "t")) >= 6
    assert_same_rows(warehouse.read("t").groupBy("n").count(), [(4, 2), (1, 4_998)])

    upsert_keys(5_000)
    assert_same_rows(warehouse.read("t").groupBy("n").count(), [(5, 2), (2, 4_998)])


def test_compaction_preserves_rows_metadata_and_large_files(spark, warehouse):
    warehouse.replace("t", spark.range(10, 20_000, numPartitions=1))
    large_files = files(warehouse, "t")
    for batch_id in range(3):
        warehouse.append("t", spark.range(batch_id, batch_id + 1), {"last": batch_id})
    expected_df = warehouse.read("t")
    compact_small_writes(warehouse, "t", small_bytes=10_000)
    assert len(files(warehouse, "t") - large_files) == 1 and large_files < files(
        warehouse, "t"
    )
    assert warehouse.version("t").notes == {"last": 2}
    assert_same_rows(warehouse.read("t"), expected_df)
