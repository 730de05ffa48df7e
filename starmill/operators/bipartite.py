"""Solver for a sparse linear system over a bipartite graph, built on joins and aggregations.

Every node has one equation:

    diagonal * value - sum over its edges of (weight * neighbour's value) = load

With positive weights that sum to less than the diagonal, this covers both PageRank and ridge regression
on two sets of offsets. The right nodes are eliminated, and the reduced system is solved by the conjugate
gradient variant of Chronopoulos and Gear (1989), which needs one Spark query per iteration and far fewer
iterations than a fixed-point method.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, monotonically_increasing_id

from starmill.runtime import (
    materialize,
    run_with_metrics,
    log_metrics,
    run_concurrently,
)

EDGES_PER_BLOCK = 2_048
MAX_ITERATIONS = 500


def solve_bipartite(
    edges: DataFrame,
    left: DataFrame,
    right: DataFrame,
    tolerance: float,
    block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Solve the system and return `left` with each node's `value` added.

    `edges` has `left`, `right` and `weight`; the node DataFrames have `name`, `degree`, `diagonal` and `load`.
    The solution is exact for a right-hand side that differs from `load` by at most `tolerance` per node.

    Edges are cached once per direction, in adjacency lists of about `block` edges, so an iteration shuffles
    only values and partial sums, and a high-degree node is spread over many tasks. Each iteration is
    materialized in the shared directory; only three scalars per iteration are collected to the driver.
    """
    left, right = run_concurrently(
        edges.sparkSession,
        *(partial(_index_nodes, nodes, block) for nodes in (left, right)),
    )
    edges = materialize(
        edges.join(
            left.selectExpr(
                "name AS left", "node AS left_node", "blocks AS left_blocks"
            ),
            "left",
        )
        .join(
            right.selectExpr(
                "name AS right", "node AS right_node", "blocks AS right_blocks", "*"
            ),
            "right",
        )
        .select(
            "left_node",
            "left_blocks",
            "right_node",
            "right_blocks",
            "weight",
            "diagonal",
            "load",
        )
    )
    left_to_right = _build_adjacency_lists(edges, "left", "right", "weight")
    right_to_left = _build_adjacency_lists(edges, "right", "left", "weight / diagonal")
    try:
        solution = _conjugate_gradient(
            _initialize_state(edges, left, tolerance), left_to_right, right_to_left
        )
    finally:
        left_to_right.unpersist()
        right_to_left.unpersist()
    return solution.select(*left.drop("node", "blocks").columns, "value")


def _index_nodes(nodes: DataFrame, block: int) -> DataFrame:
    """Add a numeric `node` id, which is cheaper to shuffle than a name, and the adjacency list count `blocks`."""
    n_blocks = ceil(col("degree") / block).cast("int")
    return materialize(
        nodes.withColumns({"node": monotonically_increasing_id(), "blocks": n_blocks})
    )


def _build_adjacency_lists(
    edges: DataFrame, source: str, target: str, weight_expr: str
) -> DataFrame:
    neighbour = F.expr(
        f"struct({target}_node AS node, {target}_blocks AS blocks, {weight_expr} AS weight)"
    )
    return (
        edges.groupBy(
            F.expr(f"{source}_node AS node"),
            F.expr(f"pmod(hash({target}_node), {source}_blocks) AS block"),
        )
        .agg(collect_list(neighbour).alias("neighbours"))
        .sortWithinPartitions("node", "block")
        .persist()
    )


def _aggregate_messages(messages: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Send each node's `signal` along its edges and compute the weighted sum at each target node."""
    return (
        messages.selectExpr(
            "node", "explode(sequence(0, blocks - 1)) AS block", "signal"
        )
        .join(adjacency_lists, ["node", "block"])
        .selectExpr("inline(neighbours)", "signal")
        .groupBy("node", "blocks")
        .agg(F.expr("sum(weight * signal) AS signal"))
    )


def _initialize_state(edges: DataFrame, left: DataFrame, tolerance: float) -> DataFrame:
    """Start all values at zero, adding the weighted loads and tolerances of its neighbours to each left node."""
    neighbour_sums = edges.groupBy(col("left_node").alias("node")).agg(
        F.expr("sum(weight / diagonal) AS share"),
        F.expr("sum(weight / diagonal * load) AS shared_load"),
    )
    return left.join(neighbour_sums, "node").selectExpr(
        *left.columns,
        "load + shared_load AS residual",
        f"{tolerance!r}D * (1 + share) AS allowance",
        "0D AS value",
        "0D AS direction",
        "0D AS effect",
    )


def _conjugate_gradient(
    state: DataFrame, left_to_right: DataFrame, right_to_left: DataFrame
) -> DataFrame:
    prev_norm_sq = prev_alpha = float("inf")
    for iteration in range(MAX_ITERATIONS):
        messages = _aggregate_messages(
            _aggregate_messages(
                state.selectExpr("node", "blocks", "residual / diagonal AS signal"),
                left_to_right,
            ),
            right_to_left,
        )
        state, metrics = run_with_metrics(
            state.join(messages, ["node", "blocks"]),
            materialize,
            size=F.expr("sum(residual * residual / diagonal)"),
            curvature=F.expr("sum(residual * (residual - signal) / diagonal)"),
            unsettled=F.expr("count_if(abs(residual) > allowance)"),
        )
        if not metrics["unsettled"]:
            log_metrics("conjugate gradient", steps=iteration)
            return state

        beta = metrics["size"] / prev_norm_sq
        alpha = metrics["size"] / (
            metrics["curvature"] - beta * metrics["size"] / prev_alpha
        )
        prev_norm_sq, prev_alpha = metrics["size"], alpha
        direction = f"(residual / diagonal + {beta!r}D * direction)"
        matvec = f"(residual - signal + {beta!r}D * effect)"
        updates = {
            "direction": direction,
            "effect": matvec,
            "value": f"value + {alpha!r}D * {direction}",
            "residual": f"residual - {alpha!r}D * {matvec}",
        }
        state = state.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        ).drop("signal")
    raise RuntimeError(f"The solution did not settle within {MAX_ITERATIONS} steps")
