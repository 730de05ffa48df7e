"""Table profiling: exact column statistics, content checksums and hot key detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DoubleType, StringType, StructField

from starmill.functions.measures import total, sum_if
from starmill.operators.frames import union_all

# The frequent-items sketch has a count error below 4 / TRACKED_KEYS of the total row count.
TRACKED_KEYS = 10_000

_DIGEST_BYTES = 32


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, distinct and empty-string counts and max string bytes per atomic column, in one scan."""
    fields = [field for field in df.schema if isinstance(field.dataType, AtomicType)]

    def cast_to_string(field: StructField) -> str:
        # Adding zero normalizes -0.0 to 0.0.
        return f"CAST(`{field.name}`{' + 0D' if isinstance(field.dataType, DoubleType) else ''} AS STRING)"

    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(map(cast_to_string, fields))})) AS (position, value)"
    )
    size = octet_length("value").cast("long")
    value = col("value").cast("binary")
    # Shuffle long values as SHA-256 digests. Grouping by size too stops a digest colliding with a short value.
    value_key = when(
        size > 2 * _DIGEST_BYTES, unhex(sha2(value, 8 * _DIGEST_BYTES))
    ).otherwise(value)
    value_counts = unpivoted.groupBy("position", size.alias("size"), value_key).agg(
        count("*").alias("n")
    )
    # Add a placeholder row per column so that an empty table reports zeros.
    placeholders = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS position"
    )

    def lookup_by_position(constants: list[str] | list[bool]) -> Column:
        return lit(constants)[col("position")]

    is_string = lookup_by_position(
        [isinstance(field.dataType, StringType) for field in fields]
    )
    return (
        union_all([value_counts.select("position", "size", "n"), placeholders])
        .groupBy("position")
        .agg(
            lookup_by_position([field.name for field in fields]).alias("column_name"),
            total("n").alias("n_rows"),
            sum_if(isnull("size"), "n").alias("n_null"),
            count("size").alias("n_distinct"),
            when(is_string, sum_if(col("size") == 0, "n")).alias("n_empty"),
            when(is_string, F.max("size")).alias("max_bytes"),
        )
        .drop("position")
    )


def content_checksum(df: DataFrame) -> str:
    """Return a checksum of the rows that is independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct(*df.columns)))
    row_count, hash_sum = df.agg(
        count("*"), total(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def find_hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null keys with roughly `min_share` of the rows or more, using a single-pass, fixed-size sketch.

    The threshold is 75% of `min_share`, so that sketch error can't exclude a key that reaches `min_share`.
    """
    threshold = 0.75 * min_share
    sketch_size = max(TRACKED_KEYS, int(20 / min_share))
    top_keys = expr(f"approx_top_k(`{key}`, {int(2 / threshold)}, {sketch_size})")
    return (
        df.where(isnotnull(key))
        .select(
            inline(top_keys).alias(key, "approx_rows"), count("*").alias("total_rows")
        )
        .where(col("approx_rows") >= threshold * col("total_rows"))
    )
