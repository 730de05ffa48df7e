"""Exact Jaccard self-join on word shingles using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

Each shingle set is sorted by ascending document frequency. Two similar sets must share a shingle in their
prefixes, so only the prefixes are joined. Shingles unique to one document sort first and match nothing. For most
documents they fill the entire prefix, so those documents are pruned early. Candidate pairs that pass the length,
positional and suffix filters (`prefix_filters`) are verified once each.

Shingles are compared as 64-bit hashes. Documents with identical sets are deduplicated into a single *node* before
candidate generation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from starmill.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    sum_by_item,
)
from starmill.llm.prefix_filters import (
    CANDIDATES_SCHEMA,
    POSTINGS_SCHEMA,
    JaccardThreshold,
)
from starmill.llm.salting import salted_join
from starmill.llm.shards import SHARD_BYTES, CorpusCounts, Shards
from starmill.llm.tasks import select_id_and_text, text_or_empty
from starmill.llm.words import hash_ngrams, hash_words
from starmill.operators.components import connected_components
from starmill.operators.feeds import semi_join
from starmill.operators.frames import top_n_per_group, union_all
from starmill.runtime import (
    Materializer,
    run_with_metrics,
    log_metrics,
    scratch_tables,
    write_scratch,
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `similarity`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null or blank text has no shingles and matches nothing. Texts are never truncated.

    The input requires `doc_id` and `text`; other columns are ignored. Matching depends only on the text, so
    duplicate rows match each other, and rows with null or duplicate ids are matched like any other. Empty input
    returns no rows. `tile_size` and `shard_bytes` control partitioning and do not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    tile_size: int = 256
    shard_bytes: int = SHARD_BYTES

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component."""
        return self._components(docs).drop("text_hash")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the lowest-id document of each component, with all its columns. Duplicate rows are reduced to one."""
        representatives = (
            self._components(docs)
            .where("doc_id <=> component_id")
            .select(struct("doc_id", "text_hash"))
        )
        join_key = struct(
            col("doc_id").cast("long").alias("doc_id"),
            xxhash64(text_or_empty()).alias("text_hash"),
        )
        keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
        representative_docs = keyed_docs.join(
            representatives.toDF("key"), "key", "left_semi"
        )
        return top_n_per_group(representative_docs, ["key"], [lit(0)], 1).select(
            "row.*"
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and a mapping from documents to their representatives.

        The first DataFrame has `left_id`, `right_id` and their `similarity`. The second maps each row's `doc_id` to
        the `representative_id` used in the first: the minimum id among documents with identical sets. Unlike
        `components`, this enumerates every matching pair within a large cluster of near-duplicates.
        """
        with self._nodes(docs) as (materialize, members, nodes, postings):
            candidates = materialize(
                self._candidates(_get_cross_group_postings(postings, materialize))
            )
            matches = self._verified(candidates, nodes).where("linked")
            representative_ids = nodes.select("node", "first_id")
            pairs = matches.join(representative_ids.toDF("a", "id_a"), "a").join(
                representative_ids.toDF("b", "id_b"), "b"
            )
            pairs = pairs.selectExpr(
                "least(id_a, id_b) AS left_id",
                "greatest(id_a, id_b) AS right_id",
                "similarity",
            )
            membership = _label_members(
                members, nodes.selectExpr("digest", "first_id AS label")
            )
            return write_scratch(pairs), write_scratch(
                membership.selectExpr("doc_id", "label AS representative_id")
            )

    @property
    def _threshold(self) -> JaccardThreshold:
        return JaccardThreshold(Fraction(str(self.similarity)))

    def _components(self, docs: DataFrame) -> DataFrame:
        with self._nodes(docs) as (materialize, members, nodes, postings):
            groups = self._groups(nodes, postings, materialize)
            min_ids = (
                groups.join(nodes, "node")
                .groupBy("group")
                .agg(F.min("first_id").alias("label"))
            )
            labels = salted_join(groups, min_ids, "group", spread_by="node").join(
                nodes, "node"
            )
            labeled_members = _label_members(
                members, materialize(labels.select("digest", "label"))
            )
            return write_scratch(
                labeled_members.selectExpr(
                    "doc_id", "n_shingles", "label AS component_id", "text_hash"
                )
            )

    @contextmanager
    def _nodes(
        self, docs: DataFrame
    ) -> Iterator[tuple[Materializer, DataFrame, DataFrame, DataFrame]]:
        """Yield a scratch materializer, all rows, the distinct sets that may match, and their prefix postings."""
        with scratch_tables(docs.sparkSession) as materialize:
            members = materialize(self._ranked_sets(docs))
            by_digest = members.where("digest IS NOT NULL").groupBy(
                "digest", "n_shingles"
            )
            nodes = by_digest.agg(
                F.min("doc_id").alias("first_id"), any_value("shared").alias("shared")
            )
            nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
            postings = nodes.select("node", "n_shingles", "shared").mapInArrow(
                self._threshold.postings, POSTINGS_SCHEMA
            )
            yield materialize, members, nodes, materialize(postings)

    def _ranked_sets(self, docs: DataFrame) -> DataFrame:
        """Return each row's `n_shingles`, plus the set `digest` and `shared` shingles of rows that may match."""
        shards = Shards.of(
            select_id_and_text(docs).withColumn("text_hash", xxhash64("text")),
            self.shard_bytes,
        )
        frequencies = CorpusCounts.over(shards)

        def rank_shingles(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            shingles, offsets = _build_shingle_sets(rows["text"], self.shingle_words)
            counts = frequencies.look_up(shingles, blocks)
            sizes = np.diff(offsets)
            row_indices = offsets_to_parent_indices(offsets)
            n_unique = sum_by_item((counts == 1).astype(np.int64), offsets)
            may_match = (n_unique < self._threshold.prefix_length(sizes)) & (sizes > 0)
            shared_indices = np.flatnonzero(may_match[row_indices] & (counts > 1))
            shared_indices = shared_indices[
                np.lexsort((counts[shared_indices], row_indices[shared_indices]))
            ]
            digests = [
                xxhash.xxh3_128_digest(shingles[start:stop]) if is_candidate else None
                for is_candidate, (start, stop) in zip(
                    may_match, pairwise(offsets), strict=True
                )
            ]
            return pa.table(
                {
                    "doc_id": rows["doc_id"],
                    "text_hash": rows["text_hash"],
                    "copies": rows["copies"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shared": to_list_array(
                        shingles[shared_indices].view(np.int64),
                        lengths_to_offsets((sizes - n_unique) * may_match),
                    ),
                }
            )

        counts = frequencies.request(
            shards,
            lambda rows: _build_shingle_sets(rows["text"], self.shingle_words)[0],
        )
        schema = "doc_id long, text_hash long, copies long, n_shingles long, digest binary, shared array<long>"
        return shards.per_input_row(shards.apply_with(counts, rank_shingles, schema))

    def _groups(
        self, nodes: DataFrame, postings: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Assign each `node` to a `group`, its connected component, without enumerating every edge.

        Each iteration verifies a group's top candidates in larger groups and merges the groups that match. Pairs
        within a group are never generated. The first iteration compares only within tiles, which takes linear time
        and already merges most of a large near-duplicate cluster. The candidate limit then grows until an iteration
        over all tiles drops no candidates, so no edge between components is missed.
        """
        groups = nodes.selectExpr("node", "node AS group")
        posting_lists = _get_cross_group_postings(postings, materialize)
        verified_batches: list[DataFrame] = []
        for iteration in count():
            max_candidates = 2 * 16**iteration
            candidates = self._candidates(
                posting_lists, max_candidates, across_tiles=iteration > 0
            )
            ranked = top_n_per_group(
                candidates, ["group_a"], [desc("bound"), "a", "b"], max_candidates
            )
            top_candidates, candidate_metrics = run_with_metrics(
                ranked,
                materialize,
                pairs=F.count("*"),
                full=count_if(col("position") == max_candidates),
            )
            if not candidate_metrics["pairs"]:
                if iteration:
                    return groups
                continue
            unverified_pairs = top_candidates.withColumn(
                "pair", array_sort(array("a", "b"))
            )
            if verified_batches:
                unverified_pairs = unverified_pairs.join(
                    union_all(verified_batches).select("pair"), "pair", "left_anti"
                )
            verified_pairs, match_metrics = run_with_metrics(
                self._verified(unverified_pairs, nodes),
                materialize,
                verified=F.count("*"),
                links=count_if("linked"),
            )
            verified_batches.append(verified_pairs)
            log_metrics("jaccard_join", allowance=max_candidates, **match_metrics)
            if match_metrics["links"]:
                merged = connected_components(
                    verified_pairs.where("linked").select("group_a", "group_b")
                )
                relabeled = salted_join(
                    groups,
                    merged.toDF("group", "merged"),
                    "group",
                    spread_by="node",
                    how="left",
                )
                groups = materialize(
                    relabeled.select("node", coalesce("merged", "group").alias("group"))
                )
            if iteration and not candidate_metrics["full"]:
                return groups
            if match_metrics["links"]:
                group_sizes = groups.groupBy("group").agg(F.count("*").alias("weight"))
                weighted_groups = materialize(
                    salted_join(groups, group_sizes, "group", spread_by="node")
                )
                posting_lists = materialize(
                    _get_cross_group_postings(postings, materialize, weighted_groups)
                )
                postings = posting_lists.select(*postings.columns)

    def _candidates(
        self,
        posting_lists: DataFrame,
        max_candidates: int | None = None,
        across_tiles: bool = True,
    ) -> DataFrame:
        """Return distinct cross-group node pairs `a`, `b` that pass all filters, with an upper `bound` on similarity.

        Each posting list is split into chunks of about `tile_size` postings. A *tile* consists of one or two chunks,
        so no task has to hold an entire list. If the largest group spans several chunks, those chunks are not paired
        with each other.
        """

        def chunk_count_sql(n_postings: str) -> str:
            return f"int(ceil(({n_postings}) / {self.tile_size}))"

        isolate_largest = f"largest.count > {self.tile_size}"
        chunked = posting_lists.selectExpr(
            "shingle",
            "struct(node, group, weight, size, position, suffix) AS posting",
            f"IF({isolate_largest}, {chunk_count_sql('total - largest.count')}, {chunk_count_sql('total')}) AS n_mixed",
            f"IF({isolate_largest}, {chunk_count_sql('largest.count')}, 0) AS n_uniform",
            f"{isolate_largest} AND group = largest.group AS is_uniform",
            "hash(shingle, node) AS draw",
            "IF(is_uniform, n_mixed + pmod(draw, n_uniform), pmod(draw, n_mixed)) AS chunk",
        )
        partner_chunks = (
            "sequence(0, n_mixed + IF(is_uniform, 0, n_uniform) - 1)"
            if across_tiles
            else "array(chunk)"
        )
        tiles = (
            chunked.select("*", explode(expr(partner_chunks)).alias("partner"))
            .groupBy("shingle", least("chunk", "partner"), greatest("chunk", "partner"))
            .agg(
                expr("collect_list(IF(chunk < partner, posting, NULL))").alias(
                    "visitors"
                ),
                expr("collect_list(IF(chunk >= partner, posting, NULL))").alias(
                    "hosts"
                ),
                expr("any_value(chunk = partner)").alias("is_single"),
            )
        )
        candidates = tiles.selectExpr(
            "concat(visitors, hosts) AS postings",
            "size(visitors) AS n_visitors",
            "is_single",
        )
        threshold = self._threshold
        candidates = candidates.mapInArrow(
            lambda batches: threshold.candidates(batches, max_candidates),
            CANDIDATES_SCHEMA,
        )
        return candidates.groupBy("group_a", "group_b", "a", "b").agg(
            F.max("bound").alias("bound")
        )

    def _verified(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Add each pair's exact `similarity` and a `linked` flag for whether it meets the threshold.

        The join on `b` is salted because an entire group may be paired with the same node.
        """
        candidate_nodes = pairs.selectExpr("stack(2, a, b) AS node")
        shingle_sets = semi_join(
            nodes.select("node", "n_shingles", "shared"), candidate_nodes, "node"
        )
        with_set_b = salted_join(
            pairs, shingle_sets.toDF("b", "size_b", "set_b"), "b", spread_by="a"
        )
        with_both_sets = with_set_b.join(shingle_sets.toDF("a", "size_a", "set_a"), "a")
        overlap = size(array_intersect("set_a", "set_b")).cast("long")
        union_size = col("size_a") + col("size_b") - overlap
        min_similarity = self._threshold.similarity
        is_match = (
            overlap * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        return with_both_sets.select(
            *pairs.columns,
            (overlap / union_size).alias("similarity"),
            is_match.alias("linked"),
        )


def _get_cross_group_postings(
    postings: DataFrame, materialize: Materializer, groups: DataFrame | None = None
) -> DataFrame:
    """Return postings of shingles shared by multiple groups, with each posting list's `total` and `largest` group.

    `groups` maps each `node` to its `group` and that group's `weight`. If omitted, each node is its own group.
    """

    def with_groups(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", "node AS group", "1L AS weight")
            if groups is None
            else df.join(groups, "node")
        )

    group_counts = with_groups(postings).groupBy("shingle", "group").count()
    shingle_stats = group_counts.groupBy("shingle").agg(
        F.sum("count").alias("total"), F.max(struct("count", "group")).alias("largest")
    )
    return with_groups(
        postings.join(
            materialize(shingle_stats.where("total > largest.count")), "shingle"
        )
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    shingles, offsets = hash_ngrams(*hash_words(*flatten_bytes(texts)), shingle_words)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    run_offsets = find_run_offsets(offsets_to_parent_indices(offsets), shingles)
    return shingles[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)


def _label_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each row to its `label` on `digest`. Rows with a null digest use their own `doc_id` as the label."""
    singletons = members.where("digest IS NULL").withColumn("label", col("doc_id"))
    return singletons.unionByName(
        salted_join(members, labels, "digest", spread_by="doc_id")
    )
