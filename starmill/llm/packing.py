"""Bin-pack documents into as few training sequences as possible, splitting only those that exceed one sequence.

Chunks that fill a sequence need no packing. The rest are sorted by length and distributed in snake order across
*pools* of bounded size, so each pool has the same length distribution as the corpus. Each pool is packed by an
island-model grouping genetic algorithm (`grouping`). Between epochs, each island's best packing migrates to the next
island in its pool. There is no migration between pools, so each pool is one Spark group and its populations are never
shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from starmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from starmill.llm.grouping import Island, Packing
from starmill.llm.tasks import (
    BATCH_BYTES,
    bounded_batches,
    select_id_and_text,
    ship_library,
)
from starmill.llm.tokens import broadcast_encoder
from starmill.operators.keys import assign_dense_keys
from starmill.runtime import run_with_metrics, log_metrics, write_scratch

# Noise applied to the best-fit-decreasing order when initializing populations. A pool's first individual gets none.
_ORDER_NOISE = 0.05


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Results are deterministic and never worse than best-fit decreasing in each pool."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 5
    epochs: int = 3
    children_per_epoch: int = 50
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the chunks into sequences of at most `capacity` tokens.

    Returns one row per chunk: `doc_id`, its index (`piece`) and `start` within the document, `length`, token `ids` as
    little-endian 32-bit integers, their checksum `ids_crc32`, `sequence_id`, and `offset` within the sequence. The
    checksum is stored with the chunk, so callers that drop `ids` avoid rereading or shuffling them.

    Documents of any length are split into chunks of `capacity` tokens plus a remainder. Null or empty text yields
    only `end_id`. All rows are packed, including duplicate rows and rows with null or duplicate ids. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    chunks = _tokenize_and_chunk(docs, tokenizer_path, capacity, end_id)
    chunks = write_scratch(
        chunks.withColumns(
            {"ids_crc32": crc32("ids"), "item": monotonically_increasing_id()}
        )
    )
    full_chunks = chunks.where(col("length") == capacity)
    partial_chunks = chunks.where(col("length") < capacity)
    ranked = assign_dense_keys(
        partial_chunks.select("item", "length", "doc_id"),
        [desc("length"), "doc_id", "item"],
        "rank",
        start=0,
    )
    assignments = assign_bins(ranked, capacity, evolution)
    packed_full = full_chunks.withColumns(
        {"sequence_id": 2 * col("item") + 1, "offset": lit(0).cast("long")}
    )
    packed_partial = partial_chunks.join(
        assignments.withColumn("sequence_id", 2 * col("bin")).drop("bin"), "item"
    )
    return packed_full.unionByName(packed_partial).drop("item")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence, with its `ids`, `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        chunks.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def assign_bins(
    items: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each `item` a `bin` and `offset`, given its `length` and zero-based `rank` by descending length."""
    n_pools = max(math.ceil(items.count() / evolution.pool_size), 1)
    # Assign in snake order so the first pool doesn't get the longest item of every round.
    round_idx = expr(f"rank div {n_pools}")
    position = col("rank") % n_pools
    pool = when(round_idx % 2 == 0, position).otherwise(n_pools - 1 - position)
    pooled = items.select("item", "length", pool.alias("pool"), round_idx.alias("slot"))

    def pack_pool(pool_items: pa.Table) -> pa.Table:
        pool_items, pool_id = pool_items.sort_by("slot"), pool_items["pool"][0].as_py()
        sizes = pool_items["length"].to_numpy().astype(np.int64)
        bins = (
            pool_id * evolution.pool_size
            + _find_best_packing(pool_id, sizes, capacity, evolution).bins
        )
        return pa.table(
            {
                "item": pool_items["item"],
                "length": sizes,
                "bin": bins,
                "offset": _offsets(bins, sizes),
            }
        )

    # Use an explicit partition count; otherwise Spark would coalesce the partitions because the pools are small.
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ship_library(items.sparkSession)
    schema = f"item {dict(items.dtypes)['item']}, length long, bin long, offset long"
    assignments, metrics = run_with_metrics(
        pooled.repartition(n_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema),
        write_scratch,
        bins=count_if(col("offset") == 0),
        fewest_possible=ceil(F.sum("length") / capacity),
    )
    log_metrics("packing", pools=n_pools, **metrics)
    return assignments.drop("length")


def _find_best_packing(
    pool_id: int, sizes: np.ndarray, capacity: int, evolution: EvolutionConfig
) -> Packing:
    """Evolve a pool's islands for all epochs with ring migration, and return the best packing across islands."""
    populations: list[list[Packing]] = []
    for epoch in range(evolution.epochs):
        next_populations = []
        for island_idx in range(evolution.islands):
            island = Island(
                sizes,
                capacity,
                np.random.default_rng([evolution.seed, pool_id, island_idx, epoch]),
            )
            if epoch == 0:
                population = [
                    island.founder(_ORDER_NOISE * (island_idx + k > 0))
                    for k in range(evolution.population)
                ]
            else:
                migrant = populations[island_idx - 1][0]
                # Only one packing survives per cost. Sort by bins so ties don't depend on the source island.
                population = sorted(
                    [migrant, *populations[island_idx]],
                    key=lambda packing: packing.bins.tobytes(),
                )
            next_populations.append(
                island.evolve(
                    population, evolution.population, evolution.children_per_epoch
                )
            )
        populations = next_populations
    return min(
        (best for best, *_ in populations),
        key=lambda packing: (packing.cost, packing.bins.tolist()),
    )


def _offsets(bins: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Return each item's start offset within its bin, placing items contiguously in input order."""
    bin_loads, offsets = Counter(), []
    for bin_id, size in zip(bins.tolist(), sizes.tolist(), strict=True):
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
    return offsets


def _tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    ship_library(docs.sparkSession)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, max_bytes=2 * BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            n_chunks = -(-np.diff(offsets) // capacity)
            doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_chunks))
            chunk_indices = concat_ranges(0, n_chunks)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(ids, chunk_offsets).cast(pa.binary()),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
