"""Copy-on-write merges that update stored tables without a full reload.

A scan of the key column finds the files or partitions that contain changed rows. Only those are
rewritten, and only their names are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from starmill.operators.changes import is_delete, latest_per_key, get_unapplied_changes
from starmill.operators.feeds import anti_join, semi_join
from starmill.operators.frames import union_all
from starmill.sinks.warehouse import (
    CommitMetadata,
    StagedWrite,
    Warehouse,
    partition_of,
    get_source_file_column,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeResult:
    """The affected row counts of a merge, and the files or partitions that it rewrote."""

    inserted: int
    updated: int
    deleted: int
    rewritten: frozenset[str]


@dataclass(frozen=True)
class StagedRewrite:
    """Staged replacements for some of a table's files, along with the paths that remain unchanged."""

    warehouse: Warehouse
    staged: StagedWrite
    untouched: list[str]

    def rows(self) -> DataFrame:
        """Return the full table as it will be once this rewrite is published."""
        return self.warehouse.read(
            self.staged.table, [*self.untouched, *self.staged.paths]
        )

    def publish(self, metadata: CommitMetadata | None = None) -> None:
        self.warehouse.amend(self.staged, self.untouched, metadata)


def stage_rewrite(
    warehouse: Warehouse,
    table: str,
    delete_keys: Sequence[DataFrame],
    inserts_df: DataFrame,
) -> StagedRewrite:
    """Stage a rewrite of an unpartitioned table that deletes rows matching `delete_keys` and adds `inserts_df`.

    A stored row is deleted if it matches a row of any DataFrame in `delete_keys` on all of that DataFrame's columns.
    """
    target_df = warehouse.read(table).withColumn("_file", get_source_file_column())
    matched_df = union_all(
        target_df.join(keys_df, keys_df.columns, "left_semi").select("_file")
        for keys_df in delete_keys
    )
    affected_files = {file for (file,) in matched_df.distinct().collect()}
    affected_df = retained_df = warehouse.read(table, affected_files)
    for keys_df in delete_keys:
        retained_df = retained_df.join(keys_df, keys_df.columns, "left_anti")
    staged = warehouse.stage(
        table, retained_df.select(affected_df.columns).unionByName(inserts_df)
    )
    return StagedRewrite(
        warehouse, staged, warehouse.paths_without(table, affected_files)
    )


def replace_keys(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    key: str,
    upserts_df: DataFrame,
    metadata: CommitMetadata | None = None,
) -> None:
    """Delete the rows of an unpartitioned table whose `key` appears in `changes`, and insert `upserts_df`."""
    stage_rewrite(warehouse, table, [changes.select(key)], upserts_df).publish(metadata)


def merge_changes(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    key: str,
    partition: Column | None = None,
    admit: Transform = lambda df: df,
) -> MergeResult:
    """Apply a change log to a table with one row per `key`, optionally partitioned by `partition`.

    `admit` filters the changed records; any it drops are deleted from the table. The latest change per key is
    recorded in the `<table>_changes` journal, so duplicate or stale changes in later logs are ignored. The journal
    is published last: a failure leaves the table at either its old or new version, and a retry completes the merge.
    """
    journal_table = f"{table}_changes"
    # A full reload clears the `merged_since` commit metadata, so the next merge starts a new journal.
    version = warehouse.version(table)
    epoch_metadata = {"merged_since": version.notes.get("merged_since", version.number)}
    is_same_epoch = warehouse.version(journal_table).notes == epoch_metadata
    pending_changes = (
        get_unapplied_changes(changes, warehouse.read(journal_table), key)
        if is_same_epoch
        else latest_per_key(changes, [key])
    )
    staged = warehouse.stage(journal_table, pending_changes)
    latest_changes = warehouse.read_staged(staged)

    target_df = warehouse.read(table)
    upserts_df = admit(latest_changes.where(~is_delete())).select(*target_df.columns)
    result = _compute_merge_result(
        target_df, latest_changes, upserts_df, key, partition
    )
    if partition is None:
        _rewrite_files(
            warehouse,
            table,
            result.rewritten,
            _make_merge_transform(latest_changes, key, upserts_df),
            epoch_metadata,
        )
    else:
        _rewrite_partitions(
            warehouse,
            table,
            result.rewritten,
            _make_merge_transform(latest_changes, key, upserts_df),
            epoch_metadata,
            partition,
        )
    warehouse.amend(
        staged, keep=staged.follows.paths if is_same_epoch else (), notes=epoch_metadata
    )
    return result


def _compute_merge_result(
    target_df: DataFrame,
    latest_changes: DataFrame,
    upserts_df: DataFrame,
    key: str,
    partition: Column | None,
) -> MergeResult:
    destination = (lit(None) if partition is None else partition).cast("string")
    origin = get_source_file_column() if partition is None else destination
    matched_df = semi_join(
        target_df.select(key, origin.alias("origin")), latest_changes, key
    )
    source_df = upserts_df.select(
        key, destination.alias("destination"), lit(True).alias("remains")
    )
    summary_df = matched_df.join(source_df, key, "full").selectExpr(
        "count_if(origin IS NULL)",
        "count_if(origin IS NOT NULL AND remains)",
        "count_if(remains IS NULL)",
        "array_union(collect_set(origin), collect_set(destination))",
    )
    *counts, files_or_partitions = summary_df.first()
    return MergeResult(*counts, frozenset(files_or_partitions))


def _make_merge_transform(
    changes: DataFrame, key: str, upserts_df: DataFrame
) -> Transform:
    return lambda target_df: anti_join(target_df, changes, key).unionByName(upserts_df)


def _rewrite_files(
    warehouse: Warehouse,
    table: str,
    files: Collection[str],
    transform: Transform,
    metadata: CommitMetadata | None,
) -> None:
    staged = warehouse.stage(table, transform(warehouse.read(table, files)))
    warehouse.amend(staged, warehouse.paths_without(table, files), metadata)


def _rewrite_partitions(
    warehouse: Warehouse,
    table: str,
    partition_values: Collection[str],
    transform: Transform,
    metadata: CommitMetadata,
    partition: Column,
) -> None:
    paths = warehouse.version(table).paths
    affected_df = warehouse.read(
        table, [path for path in paths if partition_of(path) in partition_values]
    )
    staged = warehouse.stage(table, transform(affected_df), partition)
    warehouse.amend(
        staged,
        [path for path in paths if partition_of(path) not in partition_values],
        metadata,
    )
