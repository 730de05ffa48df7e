"""Helpers for numeric measures and for combining partial aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def finite(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < math.inf, number)


def total(count: Column | str) -> Column:
    """Sum partial counts, returning 0 instead of null if there are none."""
    return coalesce(F.sum(count), lit(0))


def sum_if(condition: Column, count: Column | str) -> Column:
    """Sum the partial counts of the rows that match `condition`."""
    return total(when(condition, col(count) if isinstance(count, str) else count))


def pooled_mean(partial_sum: Column | str, partial_count: Column | str) -> Column:
    """Compute the overall mean from partial sums and counts, or null if there are no values."""
    return try_divide(F.sum(partial_sum), F.sum(partial_count))
