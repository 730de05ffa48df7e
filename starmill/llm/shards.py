"""Process every n-gram or suffix of a corpus without creating a Spark row for each.

Documents are hash-partitioned into shards of a few megabytes. A task converts a shard into a NumPy record array,
and the records are shuffled to other shards in compressed blocks, at a few bytes per record.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from starmill.llm.arrays import find_run_offsets
from starmill.llm.tasks import ship_library
from starmill.operators.frames import repeat_rows
from starmill.runtime import write_scratch

SHARD_BYTES = 4 << 20
FAN_OUT = 1024

BLOCKS_SCHEMA = "shard long, block binary"

# Per-row overhead added to the text size, so that rows with empty text also count towards the shard size.
_ROW_BYTES = 64


class Codec(Protocol):
    def encode(self, records: np.ndarray) -> bytes: ...

    def decode(self, blocks: Sequence[bytes]) -> np.ndarray: ...


@dataclass(frozen=True)
class BytePlaneCodec:
    """Compresses fixed-width records as byte planes, so that constant and sorted fields take almost no space."""

    dtype: np.dtype

    def records(self, **fields: np.ndarray | int) -> np.ndarray:
        records = np.zeros(len(fields["to"]), self.dtype)
        for name, values in fields.items():
            records[name] = values
        return records

    def encode(self, records: np.ndarray) -> bytes:
        return zstandard.compress(
            records.view(np.uint8).reshape(-1, self.dtype.itemsize).T.tobytes(), 1
        )

    def decode(self, blocks: Sequence[bytes]) -> np.ndarray:
        width = self.dtype.itemsize
        planes = [
            np.frombuffer(zstandard.decompress(block), np.uint8).reshape(width, -1)
            for block in blocks
        ]
        return (
            np.concatenate([np.zeros((width, 0), np.uint8), *planes], axis=1)
            .T.ravel()
            .view(self.dtype)
        )


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to the shard in their `to` field, preserving order per sender.

    An all-to-all shuffle would make the block count quadratic in the corpus size. Instead, each shard writes at
    most `fan_out` blocks. With more shards than that, records are routed over multiple hops, each resolving one
    digit of the destination shard id. Three hops can address a billion shards.
    """

    n_shards: int
    fan_out: int
    codec: Codec

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.n_shards)

    def send(self, records: np.ndarray, sender: int, hop: int = 0) -> pa.Table:
        radix = int(self.n_shards ** (1 / self.hops)) + 1
        place_value = radix**hop
        digits = records["to"].astype(np.int64) // place_value % radix
        order = np.argsort(digits, kind="stable")
        records, digits = records.take(order), digits[order]
        offsets = find_run_offsets(digits)
        blocks = [
            self.codec.encode(records[start:stop]) for start, stop in pairwise(offsets)
        ]
        receivers = (
            sender
            + (digits[offsets[:-1]] - sender // place_value % radix) * place_value
        )
        return pa.table({"shard": receivers, "block": pa.array(blocks, pa.binary())})

    def receive(self, blocks: pa.Table) -> np.ndarray:
        return self.codec.decode(blocks["block"].to_pylist())


def get_shard_id(table: pa.Table) -> int:
    return table["shard"][0].as_py()


@dataclass(frozen=True)
class Shards:
    """Rows with `doc_id` and `text`, partitioned by `shard`. Spark reuses one shuffle for all uses within a query.

    Hash partitioning can't separate identical rows. If rows with the same id and text would exceed the shard size,
    identical rows are aggregated first (`combined`), with their count in `copies`. Include that column in the result
    and call `per_input_row` to restore the duplicates.
    """

    rows: DataFrame
    n_shards: int
    n_tasks: int
    n_bytes: int
    fan_out: int
    combined: bool

    @classmethod
    def of(
        cls, df: DataFrame, shard_bytes: int = SHARD_BYTES, fan_out: int = FAN_OUT
    ) -> Shards:
        spark = df.sparkSession
        ship_library(spark)
        row_hash = xxhash64("doc_id", "text")
        n_bytes, total_size, has_skew = _compute_size_stats(df, row_hash, shard_bytes)
        if has_skew:
            row_hash = xxhash64(struct(*df.columns).cast("string"))
            df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        else:
            df = df.withColumn("copies", lit(1).cast("long"))
        n_shards = max(
            math.ceil(total_size / shard_bytes),
            2 * spark.sparkContext.defaultParallelism,
        )
        n_tasks = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
        sharded_df = df.withColumn("shard", pmod(row_hash, lit(n_shards))).repartition(
            n_tasks, "shard"
        )
        return cls(sharded_df, n_shards, n_tasks, n_bytes, fan_out, has_skew)

    def per_input_row(self, results: DataFrame) -> DataFrame:
        """Restore one row per input row by repeating each result row `copies` times."""
        if not self.combined:
            return results.drop("copies")
        return repeat_rows(write_scratch(results), "copies", "copy").drop("copy")

    def route(self, codec: Codec) -> ShardRouter:
        return ShardRouter(self.n_shards, self.fan_out, codec)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.rows.groupBy("shard").applyInArrow(func, schema)

    def apply_with(
        self, blocks: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema
    ) -> DataFrame:
        """Cogroup each shard's rows with the `blocks` routed to it and apply `func`."""
        return (
            self.rows.groupBy("shard")
            .cogroup(self.gather(blocks))
            .applyInArrow(func, schema)
        )

    def gather(self, blocks: DataFrame) -> GroupedData:
        # Set the partition count explicitly; otherwise Spark would size tasks by compressed bytes.
        return blocks.repartition(self.n_tasks, "shard").groupBy("shard")

    def deliver(self, blocks: DataFrame, router: ShardRouter) -> DataFrame:
        """Forward the blocks from `router.send` hop by hop until they are addressed to their destination shards."""

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda table: router.send(
                router.receive(table), get_shard_id(table), hop
            )

        for hop in range(1, router.hops):
            blocks = self.gather(blocks).applyInArrow(
                make_forwarder(hop), BLOCKS_SCHEMA
            )
        return blocks


def _compute_size_stats(
    df: DataFrame, row_hash: Column, shard_bytes: int
) -> tuple[int, int, bool]:
    """Return total text bytes, total size with row overhead, and whether rows sharing a hash exceed `shard_bytes`."""
    stats = df.groupBy(row_hash).agg(
        expr("zeroifnull(sum(octet_length(text))) AS n_bytes"), expr("count(*) AS n")
    )
    return (
        stats.withColumn("weight", col("n_bytes") + col("n") * _ROW_BYTES)
        .selectExpr(
            "zeroifnull(sum(n_bytes))",
            "zeroifnull(sum(weight))",
            f"count_if(n > 1 AND weight > {shard_bytes}) > 0",
        )
        .first()
    )


COUNT_CODEC = BytePlaneCodec(
    np.dtype([("to", "<u4"), ("sender", "<u4"), ("key", "<u4"), ("count", "<u4")])
)


@dataclass(frozen=True)
class CorpusCounts:
    """Computes corpus-wide occurrence counts for each shard's hashes.

    Each shard sends one partial count per distinct hash, so even a hash found in every document isn't a hot key.
    Hashes are truncated to the id of the aggregating shard plus 32 bits. The few that collide share a count, so
    counts are never underestimated and a given hash gets the same count on every shard.
    """

    route: ShardRouter

    @classmethod
    def over(cls, shards: Shards) -> CorpusCounts:
        return cls(shards.route(COUNT_CODEC))

    def request(
        self, shards: Shards, hash_func: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count the hashes produced by `hash_func` across all shards. Returns the blocks to pass to `look_up`."""

        def compute_partial_counts(table: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                self._shortened(hash_func(table)), return_counts=True
            )
            shard = get_shard_id(table)
            return self.route.send(
                COUNT_CODEC.records(
                    to=keys >> 32, sender=shard, key=keys, count=counts
                ),
                shard,
            )

        def merge_counts(blocks: pa.Table) -> pa.Table:
            partials = self.route.receive(blocks)
            shard = get_shard_id(blocks)
            _, inverse = np.unique(partials["key"], return_inverse=True)
            totals = np.bincount(inverse, partials["count"]).clip(
                max=np.iinfo(np.uint32).max
            )
            return self.route.send(
                COUNT_CODEC.records(
                    to=partials["sender"], sender=shard, count=totals[inverse]
                ),
                shard,
            )

        partial_counts = shards.deliver(
            shards.apply(compute_partial_counts, BLOCKS_SCHEMA), self.route
        )
        return shards.deliver(
            shards.gather(partial_counts).applyInArrow(merge_counts, BLOCKS_SCHEMA),
            self.route,
        )

    def look_up(self, hashes: np.ndarray, blocks: pa.Table) -> np.ndarray:
        """Return the global count for each of the `hashes` a shard submitted. Totals arrive in request order."""
        totals = self.route.receive(blocks)
        _, inverse = np.unique(self._shortened(hashes), return_inverse=True)
        return totals["count"][np.argsort(totals["sender"], kind="stable")][inverse]

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        target_shard = (hashes >> 32) * np.uint64(self.route.n_shards) >> 32
        return target_shard << 32 | hashes & 0xFFFFFFFF
