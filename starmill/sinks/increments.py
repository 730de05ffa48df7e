"""Incremental upserts and small-file compaction, with costs that scale with the writes rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starmill.runtime import materialize
from starmill.sinks.warehouse import CommitMetadata, Version, Warehouse, partition_of

SMALL_WRITE_BYTES = 256 << 20

_BUCKETS = "buckets"


@dataclass(frozen=True)
class KeyedTable:
    """A table of running totals or latest states that stores exactly one row per value of `keys`.

    Rows are hash-partitioned by key into buckets, so an upsert reads and rewrites only the affected buckets.
    As with Spark's streaming state, the bucket count is fixed to `spark.sql.shuffle.partitions` at the first write.

    `fold` aggregates rows to at most one per key. It must be associative, like sum or max, so that applying
    it incrementally gives the same result.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]

    def replace(self, df: DataFrame) -> None:
        n_buckets = self._n_buckets(Version())
        staged = self.warehouse.stage(self.name, self.fold(df), self._bucket(n_buckets))
        self.warehouse.publish(staged, {_BUCKETS: n_buckets})

    def upsert(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Merge `df` into the table using `fold`, and publish the result with the given commit `metadata`."""
        version = self.warehouse.version(self.name)
        updates_df = materialize(self.fold(df))
        n_buckets = self._n_buckets(version)
        affected_paths = self._paths_of(updates_df, version)
        merged_df = (
            self.fold(
                self.warehouse.read(self.name, affected_paths).unionByName(updates_df)
            )
            if affected_paths
            else updates_df
        )
        staged = self.warehouse.stage(self.name, merged_df, self._bucket(n_buckets))
        unchanged_paths = [path for path in version.paths if path not in affected_paths]
        self.warehouse.amend(
            staged, unchanged_paths, {_BUCKETS: n_buckets, **(metadata or {})}
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `df` hash to."""
        return self.warehouse.read(
            self.name, self._paths_of(df, self.warehouse.version(self.name))
        )

    def _paths_of(self, df: DataFrame, version: Version) -> set[str]:
        if _BUCKETS not in version.notes:
            return set(version.paths)
        bucket_ids = {
            bucket
            for (bucket,) in df.select(self._bucket(version.notes[_BUCKETS]))
            .distinct()
            .collect()
        }
        return {path for path in version.paths if int(partition_of(path)) in bucket_ids}

    def _n_buckets(self, version: Version) -> int:
        return version.notes.get(_BUCKETS) or int(
            self.warehouse.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(n_buckets))


def compact_small_writes(
    warehouse: Warehouse, table: str, small_bytes: int = SMALL_WRITE_BYTES
) -> None:
    """Compact the small appends of an unpartitioned table into well-sized files without changing its rows."""
    sizes = {
        path: warehouse.size(table, path) for path in warehouse.version(table).paths
    }
    small_paths = [path for path, size in sizes.items() if size < small_bytes]
    if len(small_paths) > 1:
        staged = warehouse.stage(
            table, warehouse.read(table, small_paths).hint("rebalance")
        )
        warehouse.amend(
            staged, [path for path, size in sizes.items() if size >= small_bytes]
        )
