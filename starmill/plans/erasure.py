"""Apply user erasure requests to the user dimension and fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmill.functions.measures import total
from starmill.operators.feeds import semi_join
from starmill.operators.frames import union_all
from starmill.plans.star_load import star_schema_load
from starmill.plans.suppression import PERSONAL_TABLES, record_erased_users
from starmill.plans.table_loads import review_fact_load, user_dimension_load
from starmill.runtime import run_concurrently, scratch_tables, write_scratch
from starmill.sinks.merge import replace_keys
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_table


class IncompleteErasureError(RuntimeError):
    """Raised when erased rows are gone from the tables but remain in superseded `files` from an earlier run."""

    def __init__(self, files: list[str]):
        super().__init__(
            "Remove these replaced files, which an earlier run wrote:\n"
            + "\n".join(files)
        )
        self.files = files


def erase_users(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete all rows whose `user_id` exactly matches one in `requests`. Other rows and files are unchanged.

    Superseded files containing those rows are also deleted, if this `warehouse` instance wrote them. Starmill never
    deletes files from earlier runs: it publishes the updated tables and raises `IncompleteErasureError` listing them.
    The users are added to the suppression list first, so that later loads and refreshes of these tables exclude them.
    """

    def erase_from_table(table: str) -> list[str]:
        existing = warehouse.read(table)
        if not semi_join(existing, user_ids, "user_id").isEmpty():
            replace_keys(warehouse, table, user_ids, "user_id", existing.limit(0))
        matches = semi_join(
            warehouse.read_all_files(table, "user_id"), user_ids, "user_id"
        )
        return warehouse.remove_replaced_files(
            table, [row.file for row in matches.select("file").distinct().collect()]
        )

    with scratch_tables(warehouse.spark) as write_temp:
        user_ids = write_temp(requests.select("user_id").distinct())
        record_erased_users(warehouse, user_ids)
        remaining_files = run_concurrently(
            warehouse.spark,
            *(partial(erase_from_table, table) for table in PERSONAL_TABLES),
        )
    if any(remaining_files):
        raise IncompleteErasureError(
            [file for files in remaining_files for file in files]
        )


def user_erasure(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply erasure requests and return every user's before and after row counts for auditing.

    `users` and `review` are loaded first if missing from the warehouse. `requested_at` is the user's earliest request.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.exists("users")
        or user_dimension_load(spark, data_dir, warehouse),
        lambda: warehouse.exists("review")
        or review_fact_load(spark, data_dir, warehouse),
    )
    requests = read_table(spark, data_dir, "erasure_requests").where(
        "user_id IS NOT NULL"
    )
    counts_before = write_scratch(_count_rows_per_user(warehouse, "before"))
    erase_users(warehouse, requests)
    counts_after = _count_rows_per_user(warehouse, "after")
    totals = (
        total(name).alias(name)
        for counts in (counts_before, counts_after)
        for name in counts.columns[1:]
    )
    earliest_request = F.min("requested_at").alias("requested_at")
    return (
        union_all([requests, counts_before, counts_after])
        .groupBy("user_id")
        .agg(earliest_request, *totals)
    )


def erasure_aware_reload(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the star schema, excluding users with current or past erasure requests, and return table row counts.

    Their rows remain in the sources but are never written to new files. Files from earlier loads are left unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    record_erased_users(warehouse, read_table(spark, data_dir, "erasure_requests"))
    return star_schema_load(spark, data_dir, warehouse)


def _count_rows_per_user(warehouse: Warehouse, suffix: str) -> DataFrame:
    rows = union_all(
        [
            warehouse.read("users").select("user_id"),
            warehouse.read("review").select("user_id", "is_tip"),
        ]
    )
    conditions = {"users": "is_tip IS NULL", "reviews": "NOT is_tip", "tips": "is_tip"}
    counts = (
        expr(f"count_if({condition}) AS {row_type}_{suffix}")
        for row_type, condition in conditions.items()
    )
    return rows.groupBy("user_id").agg(*counts)
