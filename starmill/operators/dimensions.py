"""Dimension tables, surrogate key lookups and many-to-many bridge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from starmill.functions.lists import SEPARATOR, split_list
from starmill.operators.frames import join_null_safe
from starmill.operators.keys import assign_dense_keys


def extract_dimension(
    df: DataFrame, natural_key: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per distinct natural key, treating nulls as equal, with dense ids from 1 in key order."""
    return assign_dense_keys(df.select(*natural_key).distinct(), natural_key, id_col)


def get_new_members(
    dimension: DataFrame,
    df: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    last_id: int | None = None,
) -> DataFrame:
    """Return the natural keys of `df` missing from `dimension`, with ids after `last_id` (default: its maximum id)."""
    max_id = (
        (dimension.agg(F.max(id_col)).first()[0] or 0) if last_id is None else last_id
    )
    new_keys = join_null_safe(
        df.select(*natural_key).distinct(),
        dimension.select(*natural_key),
        natural_key,
        "anti",
    )
    return assign_dense_keys(new_keys, natural_key, id_col, start=max_id + 1)


def attach_surrogate_key(
    df: DataFrame,
    dimension: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add the dimension's surrogate key by joining on the natural key. Unmatched rows are dropped.

    A null in the natural key matches nothing unless `null_safe` is set. No join hint is used:
    Spark broadcasts the dimension if it is small at runtime, and otherwise splits skewed partitions.
    """
    lookup = dimension.select(*natural_key, id_col)
    joined = (
        join_null_safe(df, lookup, natural_key)
        if null_safe
        else df.join(lookup, list(natural_key))
    )
    return joined.select(*df.columns, id_col)


def explode_list(
    df: DataFrame, key: str, list_col: str, output_col: str, separator: str = SEPARATOR
) -> DataFrame:
    """Return one row of `key` and `output_col` per element of a delimited list. A null list yields no rows."""
    return df.select(key, explode(split_list(list_col, separator)).alias(output_col))


def build_bridge(
    exploded: DataFrame,
    dimension: DataFrame,
    value_col: str,
    id_col: str,
    dedupe: bool = False,
) -> DataFrame:
    """Replace each value in the output of `explode_list` with its id. Duplicates are kept unless `dedupe` is set."""
    bridge = attach_surrogate_key(exploded, dimension, [value_col], id_col).drop(
        value_col
    )
    return bridge.distinct() if dedupe else bridge
