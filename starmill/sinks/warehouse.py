"""Versioned Parquet tables with staged writes and atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and can't be done while
reading them. Each write therefore goes to a new directory, and a numbered manifest then lists the
directories and files that make up the table:

    <root>/<table>/data/<write_id>/[part=<value>/]*.parquet
    <root>/<table>/versions/<number>.json

A failed job leaves the table unchanged. The manifest also stores commit metadata (`notes`), such as the
last batch applied, so data and metadata are committed together. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index
from pyspark.sql.types import CalendarIntervalType, NullType, StructType

from starmill.filesystem import Folder
from starmill.runtime import make_scratch_path
from starmill.sinks.types import UnsupportedColumnError

CommitMetadata = Mapping[str, Any]

_PART = "part"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 means the table doesn't exist yet."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    # Directories and files relative to the table's data directory, oldest first.
    paths: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write and the table version it is based on."""

    table: str
    schema: StructType
    paths: list[str]
    follows: Version


def partition_of(path: str) -> str:
    """Extract the partition value from a partition directory path."""
    return unquote(path.rpartition(f"/{_PART}=")[2])


def get_source_file_column() -> Column:
    """Return each row's source file in the format of `Version.paths`. For unpartitioned tables only."""
    return substring_index("_metadata.file_path", "/", -2)


class Warehouse:
    """Manages the tables under a root directory on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = Folder(spark, root)
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def version(self, table: str) -> Version:
        latest = self._files.last_name(f"{table}/versions/*.json")
        return (
            Version(**json.loads(self._files.read_text(f"{table}/versions/{latest}")))
            if latest
            else Version()
        )

    def exists(self, table: str) -> bool:
        return self.version(table).number > 0

    def ensure(self, table: str, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists(table):
            self.publish(StagedWrite(table, schema, [], Version()))

    def read(self, table: str, paths: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `paths`. Later writes don't affect the result."""
        version = self.version(table)
        if not version.number:
            raise LookupError(f"{self.root} has no table {table}")
        return self._scan(
            table,
            StructType.fromJson(version.schema),
            version.paths if paths is None else paths,
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self._scan(staged.table, staged.schema, staged.paths)

    def read_key(self, table: str, column: str) -> DataFrame:
        return self.read(table).select(column)

    def read_staged_key(self, staged: StagedWrite, column: str) -> DataFrame:
        return self.read_staged(staged).select(column)

    def read_all_files(self, table: str, column: str) -> DataFrame:
        """Read `column` and the source file path from all data files of an unpartitioned table, committed or not."""
        return self._scan(table, self.read_key(table, column).schema, [""]).select(
            column, get_source_file_column().alias("file")
        )

    def count(self, table: str) -> DataFrame:
        return self.read(table).agg(F.count("*"))

    def size(self, table: str, path: str) -> int:
        """Return the size in bytes of one of the table's paths."""
        return self._files.size(f"{table}/data/{path}")

    def paths_without(self, table: str, files: Collection[str]) -> list[str]:
        """Return the table's paths excluding `files`, expanding each affected directory into its remaining files."""
        affected_dirs, paths = {_get_write_dir(file) for file in files}, []
        for path in self.version(table).paths:
            if path in affected_dirs:
                paths += [
                    f"{path}/{name}"
                    for name in self._files.names(f"{table}/data/{path}/*.parquet")
                ]
            else:
                paths.append(path)
        return [path for path in paths if path not in files]

    def check(self, table: str, schema: StructType) -> None:
        unsupported = [
            column
            for column in schema
            if isinstance(column.dataType, (NullType, CalendarIntervalType))
        ]
        if unsupported:
            raise UnsupportedColumnError(table, unsupported)

    def stage(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> StagedWrite:
        """Write rows to a new directory, optionally partitioned by `partition`, without committing them."""
        base_version = self.version(table)
        write_id = uuid.uuid4().hex
        write_dir = f"{table}/data/{write_id}"
        if partition is None:
            df.write.parquet(self._files.path(write_dir))
            paths = [write_id]
        else:
            # Rebalance so that a small partition gets one file and a large one is split across tasks.
            rebalanced_df = df.withColumn(_PART, partition.cast("string")).hint(
                "rebalance", _PART
            )
            rebalanced_df.write.partitionBy(_PART).parquet(self._files.path(write_dir))
            paths = [
                f"{write_id}/{name}"
                for name in self._files.names(f"{write_dir}/{_PART}=*")
            ]
        self._written.add(write_dir)
        return StagedWrite(table, df.schema, paths, base_version)

    def publish(self, staged: StagedWrite, notes: CommitMetadata | None = None) -> None:
        """Commit a staged write, replacing all existing rows and commit metadata.

        Raises `FileExistsError` if another writer has committed since the rows were staged.
        """
        self._commit(staged, staged.paths, notes or {})

    def amend(
        self,
        staged: StagedWrite,
        keep: Iterable[str] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Like `publish`, but merge the commit metadata and retain the existing paths (only `keep`, if given)."""
        base = staged.follows
        if base.number and _get_column_types(
            StructType.fromJson(base.schema)
        ) != _get_column_types(staged.schema):
            raise ValueError(
                f"The new rows of {staged.table} have other columns than the stored ones"
            )
        self._commit(
            staged,
            [*(base.paths if keep is None else keep), *staged.paths],
            {**base.notes, **(notes or {})},
        )

    def discard(self, staged: StagedWrite) -> None:
        self._remove(
            {f"{staged.table}/data/{_get_write_dir(path)}" for path in staged.paths}
        )

    def replace(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Overwrite the table, clear its commit metadata, and return the written rows."""
        staged = self.stage(table, df, partition)
        self.publish(staged)
        return self.read_staged(staged)

    def append(
        self, table: str, df: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Append to an unpartitioned table without rewriting existing files, and return the appended rows."""
        staged = self.stage(table, df)
        self.amend(staged, notes=notes)
        return self.read_staged(staged)

    def drop_superseded(self) -> None:
        """Delete data and manifests that this instance wrote and superseded. Invalidates DataFrames that read them."""
        self._remove(self._superseded)
        self._superseded.clear()

    def remove_replaced_files(self, table: str, files: Iterable[str]) -> list[str]:
        """Delete any of `files` that this instance wrote and the table no longer uses. Return the remaining paths."""
        current_paths = set(self.version(table).paths)
        retained_paths = []
        for file in sorted(files):
            if (
                f"{table}/data/{_get_write_dir(file)}" in self._written
                and not {file, _get_write_dir(file)} & current_paths
            ):
                self._files.remove(f"{table}/data/{file}")
            else:
                retained_paths.append(self._files.path(f"{table}/data/{file}"))
        return retained_paths

    def _remove(self, paths: set[str]) -> None:
        """Delete only paths written by this instance; output from earlier runs is never deleted."""
        for path in paths & self._written:
            self._files.remove(path)
        self._written -= paths

    def _commit(
        self, staged: StagedWrite, paths: list[str], notes: CommitMetadata
    ) -> None:
        table, base = staged.table, staged.follows
        if self.version(table).number != base.number:
            raise FileExistsError(
                f"{table} has a newer version than the one that these rows were staged for"
            )
        new = Version(base.number + 1, staged.schema.jsonValue(), paths, dict(notes))
        base_manifest, new_manifest = (
            f"{table}/versions/{version.number:012d}.json" for version in (base, new)
        )
        self._files.create_text(new_manifest, json.dumps(asdict(new)))
        self._written.add(new_manifest)
        unreferenced_dirs = set(map(_get_write_dir, base.paths)) - set(
            map(_get_write_dir, paths)
        )
        self._superseded.update(
            [base_manifest],
            (f"{table}/data/{write_dir}" for write_dir in unreferenced_dirs),
        )

    def _scan(self, table: str, schema: StructType, paths: Iterable[str]) -> DataFrame:
        full_paths = (self._files.path(f"{table}/data/{path}") for path in paths)
        return self.spark.read.schema(schema).parquet(
            *full_paths, recursiveFileLookup=True
        )


def _get_write_dir(path: str) -> str:
    return path.partition("/")[0]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
