"""Exact top-k nearest neighbours per item, by Jaccard similarity of member sets.

A member of degree d generates d squared item pairs, so high-degree members would dominate the cost. Only low-degree
members go through a full self-join. The rest are handled separately, without affecting the result:

* The highest-degree members (hubs) are encoded as a bitmask per item. Hub overlap is computed from two masks, and
  among items with the same mask only the few smallest can be a top-k neighbour on hub overlap alone.
* The remaining high-degree members are processed last. By then most items have k neighbours, and the k-th similarity
  is a threshold that prunes any pair whose set sizes and remaining members can't reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmill.operators.frames import top_n_per_group
from starmill.operators.keys import assign_dense_keys
from starmill.runtime import materialize, run_with_metrics, log_metrics

HUB_DEGREE = 1_000
TILE_SIZE = 512

# Number of bits available in a non-negative long.
_MAX_HUBS = 63


def nearest_by_overlap(
    memberships: DataFrame,
    k: int,
    min_shared: int,
    hub_degree: int = HUB_DEGREE,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return up to `k` neighbours per item, as `item`, `position`, `other`, `n_shared` and `similarity`.

    `memberships` holds distinct (item, member) pairs. Neighbours share at least `min_shared` members and
    are ranked by similarity, then shared members, then id. `hub_degree` and `tile` only affect performance.
    """
    edges = materialize(memberships.toDF("item", "member"))
    members = materialize(
        edges.groupBy("member").agg(count("*").alias("degree")).where("degree > 1")
    )
    top_members = (
        members.where(col("degree") > hub_degree)
        .orderBy(desc("degree"), "member")
        .limit(_MAX_HUBS)
    )
    hubs = [row.member for row in top_members.collect()]

    hub_bit = coalesce(
        *(when(col("member") == hub, 1 << i) for i, hub in enumerate(hubs)), lit(0)
    ).cast("long")
    item_stats = edges.groupBy("item").agg(
        count("*").alias("size"), bit_or(hub_bit).alias("mask")
    )
    # Dense keys assigned in id order keep the pair rows narrow and preserve tie-breaking.
    items = assign_dense_keys(
        item_stats.where(col("size") >= min_shared), ["item"], "number"
    )

    non_hub_edges = (
        edges.where(~col("member").isin(hubs))
        .join(members, "member")
        .join(items, "item")
        .drop("item")
    )
    hub_limit_reached = len(hubs) == _MAX_HUBS
    low_degree_edges = non_hub_edges.where(col("degree") <= hub_degree)
    candidates = _find_non_hub_pairs(
        low_degree_edges, 1 if hub_limit_reached else min_shared, tile
    )
    if len(hubs) >= min_shared:
        candidates = _merge_max_overlaps(
            candidates, _find_top_hub_pairs(items, k, min_shared, tile)
        )
    if hub_limit_reached:
        high_degree_edges = non_hub_edges.where(col("degree") > hub_degree)
        candidates = _with_high_degree_members(
            candidates, high_degree_edges, k, min_shared, tile
        )

    item_lookup = items.select("number", "item")
    return (
        _rank_pairs(candidates, k)
        .join(item_lookup, "number")
        .join(item_lookup.toDF("partner", "other"), "partner")
        .select("item", "position", "other", "n_shared", "similarity")
    )


def _rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.withColumn("similarity", expr("n_shared / (sizes - n_shared)"))
    return top_n_per_group(
        scored, ["number"], [desc("similarity"), desc("n_shared"), "partner"], k
    )


def _merge_max_overlaps(pairs: DataFrame, other_pairs: DataFrame) -> DataFrame:
    """Union and deduplicate pairs, keeping the max `n_shared`. Either input may undercount, but never overcounts."""
    keys = ["number", "partner", "sizes"]
    combined = pairs.select(*keys, "n_shared").unionByName(
        other_pairs.select(*keys, "n_shared")
    )
    return combined.groupBy(*keys).agg(F.max("n_shared").alias("n_shared"))


def _with_high_degree_members(
    pairs: DataFrame, edges: DataFrame, k: int, min_shared: int, tile: int
) -> DataFrame:
    """Add the high-degree members in `edges` to the overlaps of `pairs`, plus new pairs that could reach the top k."""
    rarest_first = sort_array(collect_list(struct("degree", "member"))).alias("busy")
    lists = materialize(edges.groupBy("number", "size", "mask").agg(rarest_first))
    postings = lists.selectExpr(
        "number",
        "size",
        "mask",
        "size(busy) AS n_busy",
        "posexplode(busy) AS (place, entry)",
    )
    postings = postings.selectExpr(
        "entry.*", "number", "size", "mask", "n_busy - place AS unvisited"
    )
    members = lists.selectExpr("number", "busy.member AS members")

    def with_total_overlap(df: DataFrame) -> DataFrame:
        joined = df.join(members, "number", "left").join(
            members.toDF("partner", "its"), "partner", "left"
        )
        overlap = col("n_shared") + zeroifnull(
            array_size(array_intersect("members", "its"))
        )
        return joined.select(
            "number", "partner", "sizes", overlap.alias("n_shared")
        ).where(f"n_shared >= {min_shared}")

    def to_pairs(joined: DataFrame) -> DataFrame:
        return joined.where("a.number != b.number").selectExpr(
            "a.number",
            "b.number AS partner",
            "a.size + b.size AS sizes",
            "bit_count(a.mask & b.mask) AS n_shared",
        )

    # Seed each item with the smallest items of its rarest high-degree member, in case it has no neighbours yet.
    smallest = top_n_per_group(
        postings, ["member"], ["size", "number"], k + 1
    ).selectExpr("member", "struct(*) AS b")
    seed_pairs = to_pairs(
        postings.where("place = 0")
        .selectExpr("member", "struct(*) AS a")
        .join(smallest, "member")
    )
    top_pairs = materialize(
        _rank_pairs(with_total_overlap(_merge_max_overlaps(pairs, seed_pairs)), k)
    )

    # Positional filter: at a pair's rarest shared high-degree member, the shorter remaining list bounds their overlap.
    thresholds = top_pairs.where(col("position") == k).selectExpr(
        "number", "similarity AS floor"
    )
    postings = postings.join(thresholds, "number", "left").fillna(0.0, "floor")
    remaining = expr("unvisited + bit_count(mask)")
    probes = postings.where(
        (remaining >= min_shared) & (remaining / col("size") >= col("floor"))
    )
    max_shared = expr("least(a.unvisited, b.unvisited) + bit_count(a.mask & b.mask)")
    can_rank = (max_shared >= min_shared) & (
        max_shared / (expr("a.size + b.size") - max_shared) >= col("a.floor")
    )
    candidates = to_pairs(
        _tiled_join(probes, postings, "member", "number", tile).where(can_rank)
    ).distinct()
    candidates, metrics = run_with_metrics(
        candidates, materialize, pairs_through_busy_members=count("*")
    )
    log_metrics("overlap", **metrics)
    return _merge_max_overlaps(top_pairs, with_total_overlap(candidates))


def _find_non_hub_pairs(edges: DataFrame, min_shared: int, tile: int) -> DataFrame:
    """Return item pairs that share a non-hub member, in both directions, with their exact overlap including hubs."""
    return (
        _tiled_join(edges, edges, "member", "number", tile)
        .where("a.number < b.number")
        .groupBy(
            expr("a.number AS first"),
            expr("b.number AS second"),
            expr("a.size + b.size AS sizes"),
            expr("bit_count(a.mask & b.mask) AS shared_hubs"),
        )
        .agg(expr("count(*) + shared_hubs AS n_shared"))
        .where(col("n_shared") >= min_shared)
        .selectExpr(
            "stack(2, first, second, second, first) AS (number, partner)",
            "sizes",
            "n_shared",
        )
    )


def _find_top_hub_pairs(
    items: DataFrame, k: int, min_shared: int, tile: int
) -> DataFrame:
    """Return the pairs that could reach an item's top k on shared hubs alone.

    For a fixed overlap, a smaller neighbour has a higher similarity. It is therefore enough to keep the `k`
    smallest per overlap, plus one because the item itself may be among them.
    """
    smallest_first = ["size", "number"]
    items = items.where(bit_count("mask") >= min_shared)
    masks = (
        top_n_per_group(items, ["mask"], smallest_first, k + 1)
        .groupBy("mask")
        .agg(collect_list(struct(*smallest_first)).alias("smallest"))
        .withColumn(
            "hub",
            expr(
                f"explode(filter(sequence(0, {_MAX_HUBS - 1}), n -> getbit(mask, n) = 1))"
            ),
        )
    )
    masks = materialize(masks)
    # Safe to broadcast: at most one row per hub.
    degrees = broadcast(masks.groupBy("hub").agg(count("*").alias("degree")))
    masks = masks.join(degrees, "hub")
    candidates = (
        _tiled_join(masks, masks, "hub", "mask", tile)
        # Two masks match once per shared hub; deduplicate by keeping only the lowest hub.
        .where("(a.mask & b.mask & (shiftleft(1L, hub) - 1)) = 0")
        .selectExpr(
            "a.mask",
            "CAST(bit_count(a.mask & b.mask) AS BIGINT) AS n_shared",
            "inline(b.smallest)",
        )
        .where(col("n_shared") >= min_shared)
    )
    top_candidates = top_n_per_group(
        candidates, ["mask", "n_shared"], smallest_first, k + 1
    )
    partners = top_candidates.selectExpr(
        "mask", "n_shared", "number AS partner", "size AS partner_size"
    )
    pairs = items.join(partners, "mask").where("number != partner")
    return pairs.selectExpr(
        "number", "partner", "size + partner_size AS sizes", "n_shared"
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, id_column: str, tile: int
) -> DataFrame:
    """Join `left`, a subset of `right`, to `right` on `key`, returning the two sides as structs `a` and `b`.

    `degree` is the number of `right` rows per key. To avoid skew, a hot key is salted into square tiles of about
    `tile` rows per side, which are spread across tasks.
    """
    payload = struct(
        *(column for column in right.columns if column not in (key, "degree"))
    )
    num_tiles = ceil(col("degree") / tile)
    salt = pmod(xxhash64(id_column), num_tiles)
    all_salts = explode(sequence(lit(0), num_tiles - 1))
    join_keys = [key, "row", "column"]
    # The join output is far larger than its input, so the partition count must not depend on input size.
    spark = right.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    rows = left.select(
        key, salt.alias("row"), all_salts.alias("column"), payload.alias("a")
    )
    columns = right.select(
        key, all_salts.alias("row"), salt.alias("column"), payload.alias("b")
    )
    return rows.repartition(num_tasks, *join_keys).join(
        columns.repartition(num_tasks, *join_keys).hint("merge"), join_keys
    )
