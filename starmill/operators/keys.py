"""Deterministic surrogate keys, independent of input row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    rpad,
    struct,
)

from starmill.functions.text import row_digest
from starmill.operators.frames import repeat_rows
from starmill.operators.slices import POSITION, SLICE, sort_into_slices

# Up to this key, a top-N scan is cheaper than numbering the whole table.
_SMALL_KEY_THRESHOLD = 1_000


def assign_dense_keys(
    df: DataFrame, order: Sequence[Column | str], key_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive keys from `start` in ascending `order`, nulls first.

    Equivalent to a global `row_number` without the single-partition bottleneck: a row's key is its position
    in its slice plus the sizes of the preceding slices. Keys are deterministic if rows that tie in `order`
    are identical. The sort runs eagerly, so every later use sees the same keys.
    """
    sliced = sort_into_slices(df, order)
    n_slices = sliced.rdd.getNumPartitions()
    slice_sizes = dict(sliced.groupBy(SLICE).count().collect()) if n_slices > 1 else {}
    offsets = accumulate(
        (slice_sizes.get(slice_id, 0) for slice_id in range(n_slices - 1)),
        initial=start,
    )
    key = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}] + {POSITION}"
    )
    return sliced.withColumn(key_col, key).drop(SLICE, POSITION)


def get_row_by_dense_key(
    df: DataFrame, order: Sequence[Column | str], key_col: str, key: int
) -> DataFrame:
    """Return the row to which `assign_dense_keys` assigns `key`, or an empty DataFrame if there is none."""
    if 1 <= key <= _SMALL_KEY_THRESHOLD:
        return (
            df.orderBy(*order)
            .offset(key - 1)
            .limit(1)
            .withColumn(key_col, lit(key).cast("long"))
        )
    return assign_dense_keys(df, order, key_col).where(col(key_col) == key)


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number each set of identical rows from 1. Duplicates are counted before the shuffle and expanded after it."""
    # Grouping by a single struct forces a shuffle on all columns, even if `df` is partitioned by a skewed one.
    row_counts = df.groupBy(struct(*df.columns).alias("_row")).agg(
        count("*").alias("_copies")
    )
    return repeat_rows(row_counts, "_copies", output_col).select("_row.*", output_col)


def assign_content_keys(df: DataFrame, key_col: str, prefix: Column) -> DataFrame:
    """Assign each row of a keyless feed a string key made of `prefix`, its content hash and its duplicate number.

    Unlike a dense key, it is stable when other rows are inserted or deleted.
    """
    key = concat(prefix, row_digest(*df.columns), lit("-"), col("_copy").cast("string"))
    return number_duplicates(df, "_copy").select(key.alias(key_col), *df.columns)


def find_unused_prefix(existing: DataFrame, key_col: str, prefix: str) -> Column:
    """Return `prefix`, padded if necessary so that no `key_col` value in `existing` starts with it."""
    collisions = existing.where(col(key_col).startswith(prefix))
    width = collisions.agg(
        coalesce(F.max(length(key_col)) + 1, lit(len(prefix))).alias("width")
    )
    return width.select(rpad(lit(prefix), col("width"), "0")).scalar()
