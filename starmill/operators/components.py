"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from starmill.runtime import run_with_metrics, scratch_tables, write_scratch

# Reseeding every iteration would only halve a star graph. With one seed, its minimum label propagates in two iterations.
_ITERATIONS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column undirected edge list with its `component`, labelled by a member node.

    In each iteration, a node takes the label with the minimum hash among itself and its neighbours, and nodes
    with the same label merge. The graph shrinks by a constant factor per iteration even along a chain, so the
    iteration count grows with the logarithm of the largest component's size, not with its diameter. Neighbour
    lists are never collected. Each iteration's edges stay in the shared directory until the result is written.
    Labels are not stored: they are derived from the edges and reach the joins already partitioned by node.
    """
    with scratch_tables(edges.sparkSession) as write_table:
        edges = write_table(edges.toDF("a", "b"))
        label_mappings = []
        for iteration in count():
            labels = _find_min_neighbours(edges, seed=iteration // _ITERATIONS_PER_SEED)
            label_mappings.append(labels)
            contracted_edges = (
                edges.join(labels.toDF("a", "new_a"), "a")
                .join(labels.toDF("b", "new_b"), "b")
                .where("new_a != new_b")
                .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
                .distinct()
            )
            edges, metrics = run_with_metrics(
                contracted_edges, write_table, edges=F.count("*")
            )
            if not metrics["edges"]:
                break
        return write_scratch(reduce(_compose_labels, reversed(label_mappings)))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def make_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("name")
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_key = least(make_sort_key("node"), F.min(make_sort_key("neighbour")))
    return symmetric_edges.groupBy("node").agg(min_key["name"].alias("component"))


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", coalesce("final", "component").alias("component"))
