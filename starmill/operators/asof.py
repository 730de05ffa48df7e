"""As-of join: match each row to the latest record with the same key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from starmill.operators.frames import union_all
from starmill.operators.slices import Timeline


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Return every row of `left`, with the non-key columns of its `right` match as the struct `output_col`, or null.

    The match has the same `keys` and the greatest `time_col`, then `tiebreak_col`, at or before the left row's time.
    A right row with a null time is valid from the start. Null keys, and left rows with a null time, match nothing.

    Both sides are unioned into one timeline and right rows are forward-filled, so the cost is a
    sort regardless of how many rows share a key.
    """
    payload = struct(*(column for column in right.columns if column not in keys))
    events = union_all(
        [
            left.withColumn("_is_row", lit(True)),
            right.dropna(subset=list(keys)).select(
                *keys,
                time_col,
                lit(False).alias("_is_row"),
                col(tiebreak_col).alias("_tiebreak"),
                payload.alias("_record"),
            ),
        ]
    )
    matched = (
        Timeline.of(events, keys, [time_col, "_is_row", "_tiebreak"])
        .with_previous(output_col, col("_record"))
        .rows()
    )
    return matched.where("_is_row").select(
        *left.columns, when(isnotnull(time_col), col(output_col)).alias(output_col)
    )
