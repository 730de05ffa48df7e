"""Small helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `ValueError` if the source is missing a required column, ignoring case."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ValueError(f"{source} lacks the columns: {', '.join(missing)}")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that they are evaluated only once per row.

    Catalyst inlines a projected expression into every filter on it, but cannot do so through a generator.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized table before expensive per-row work if it may leave cores idle.

    A small Parquet file is read as one split per core, but often only one split contains rows. Only tables
    with at most one partition per core are shuffled; larger tables are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.select().rdd.getNumPartitions() <= cores else df


def repeat_rows(
    df: DataFrame, count_col: str, output_col: str, block: int = 50_000
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `output_col`. Counts must be positive.

    A row with more than `block` copies is first split into blocks, which are distributed across the cluster.
    """
    one = lit(1).cast("long")
    n_copies = col(count_col)
    block_start = col("_first")
    single_block = df.where(n_copies <= block).withColumn("_first", one)
    multi_block = (
        df.where(n_copies > block)
        .withColumn("_first", explode(sequence(one, n_copies, lit(block))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_first"
        )
    )
    copy_numbers = sequence(block_start, least(n_copies, block_start + (block - 1)))
    return (
        single_block.unionByName(multi_block)
        .withColumn(output_col, explode(copy_numbers))
        .drop(count_col, "_first")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a skewed group sends only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
