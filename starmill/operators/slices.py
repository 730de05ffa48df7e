"""Skew-resistant ordered computations that never require a whole table or key in a single task.

A window function sends all rows of a key to one task. Here the rows are range-partitioned into evenly sized
slices instead, so a hot key spans many. Each slice is scanned independently and combined with a single
summary row for the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from starmill.operators.frames import join_null_safe
from starmill.runtime import materialize

Expression = Callable[..., Column]

SLICE = "_slice"
POSITION = "_position"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def sort_into_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize `df`, adding each row's zero-based `SLICE` and `POSITION` within that slice.

    Range boundaries are sampled, so they are stable only after materialization. The input partition id
    breaks ties, which spreads even a large group of identical rows over several slices.
    """
    ranged = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
    )
    slice_columns = {
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    return materialize(ranged.sortWithinPartitions(*order).withColumns(slice_columns))


def _preceding_rows_window(partition_by: Sequence[str], order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key, with skew-resistant lag, lead and running count operations."""

    sliced: DataFrame
    keys: Sequence[str]
    # The first key of each slice; only these keys can span slices. None if there is just one slice.
    border_keys: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Timeline:
        sliced = sort_into_slices(df, [*keys, *order])
        has_multiple_slices = sliced.rdd.getNumPartitions() > 1
        return cls(
            sliced,
            keys,
            (
                sliced.where(col(POSITION) == 0).select(*keys)
                if has_multiple_slices
                else None
            ),
        )

    def with_previous(self, name: str, value: Column) -> Timeline:
        """Add the last non-null `value` from the key's preceding rows."""
        return self._with_nearest(name, value, asc, max_by)

    def with_next(self, name: str, value: Column) -> Timeline:
        """Add the first non-null `value` from the key's following rows."""
        return self._with_nearest(name, value, desc, min_by)

    def with_count_before(self, name: str, condition: Column) -> Timeline:
        """Add the count of the key's preceding rows that match `condition`."""
        indicator = condition.cast("long")
        return self._scan(
            name,
            indicator,
            asc,
            F.sum,
            F.sum(indicator),
            lambda *sums: sum(map(zeroifnull, sums)),
        )

    def where(self, condition: Column) -> Timeline:
        filtered = self.sliced.where(condition)
        return replace(
            self, sliced=filtered if self.border_keys is None else materialize(filtered)
        )

    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE, POSITION)

    def _with_nearest(
        self, name: str, value: Column, direction: Expression, agg_fn: Expression
    ) -> Timeline:
        boundary_value = agg_fn(value, when(value.isNotNull(), col(POSITION)))
        return self._scan(
            name,
            value,
            direction,
            partial(last, ignorenulls=True),
            boundary_value,
            coalesce,
        )

    def _scan(
        self,
        name: str,
        value: Column,
        direction: Expression,
        agg_fn: Expression,
        summary: Column,
        combine: Expression,
    ) -> Timeline:
        """Combine a running `agg_fn` within each slice with `agg_fn` over the `summary` of each preceding slice."""
        slice_keys = [SLICE, *self.keys]
        scanned = self.sliced.withColumn(
            name,
            agg_fn(value).over(_preceding_rows_window(slice_keys, direction(POSITION))),
        )
        if self.border_keys is None:
            return replace(self, sliced=scanned.withColumn(name, combine(name)))

        # Both broadcast sides have at most two rows per slice.
        carryover = (
            join_null_safe(
                self.sliced, broadcast(self.border_keys), self.keys, "left_semi"
            )
            .groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(
                *slice_keys,
                agg_fn("_summary")
                .over(_preceding_rows_window(self.keys, direction(SLICE)))
                .alias("_carry"),
            )
        )
        joined = join_null_safe(scanned, broadcast(carryover), slice_keys, "left")
        return replace(
            self, sliced=joined.withColumn(name, combine(name, "_carry")).drop("_carry")
        )
