"""Operators that union several feeds into one fact table and filter it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from starmill.operators.frames import union_all
from starmill.runtime import write_scratch


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns become typed nulls; extra columns are dropped."""
    existing_cols = {name.lower() for name in df.columns}

    def build_cast_expr(name: str, type_name: str) -> str:
        source = f"`{name}`" if name.lower() in existing_cols else "NULL"
        return f"CAST({source} AS {type_name}) AS `{name}`"

    return df.selectExpr(
        *(
            build_cast_expr(field.name, field.dataType.simpleString())
            for field in schema
        )
    )


def union_feeds(
    feeds: Mapping[bool | int | str, DataFrame], schema: StructType, source_col: str
) -> DataFrame:
    """Align all feeds to `schema` and union them, with each feed's label in `source_col`."""
    return union_all(
        align_to_schema(feed, schema).withColumn(source_col, lit(label))
        for label, feed in feeds.items()
    )


def semi_join(facts: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """Return the facts whose `key` occurs in `kept`. Duplicate keys in `kept` do not duplicate facts."""
    return facts.join(kept.select(key), key, "left_semi").select(*facts.columns)


def anti_join(facts: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the facts whose `key` does not occur in `excluded`."""
    return facts.join(excluded.select(key), key, "left_anti").select(*facts.columns)


def prefilter_matches(
    df: DataFrame, lookup: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that match `lookup` on `columns` (null-safe), plus rare false positives.

    Use this to reduce a large table before an exact comparison. Only the 64-bit hashes of `lookup` are
    materialized, so Spark knows their actual size and can often filter `df` during its scan.
    """
    return _filter_by_hash(df, columns, lookup.select(_hash(columns)).distinct())


def prefilter_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that are duplicated on `columns`, plus rare false positives as in `prefilter_matches`."""
    return _filter_by_hash(
        df, columns, df.groupBy(_hash(columns)).count().where("count > 1").drop("count")
    )


def _hash(columns: Sequence[str]) -> Column:
    return xxhash64(*columns).alias("_hash")


def _filter_by_hash(
    df: DataFrame, columns: Sequence[str], hashes: DataFrame
) -> DataFrame:
    return semi_join(
        df.select("*", _hash(columns)), write_scratch(hashes), "_hash"
    ).drop("_hash")
