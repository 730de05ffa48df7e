"""Salted join for skewed join keys, such as the digest of a heavily duplicated text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

_SALTS_PER_TASK = 16


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to `lookup_df`, which must be unique on `key`, spreading hot keys across tasks.

    Unless either side is within Spark's broadcast threshold, `df` is salted with a hash of its `spread_by` column, so
    partitioning is deterministic across task retries. Each lookup row is replicated only for the salts that occur with
    its key: once for a rare key, a few times per task for a hot one. Salting reads `df` twice, so it should be
    materialized first.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    if _is_broadcastable(df):
        return df.join(lookup_df, key, how)
    n_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_salts)))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
