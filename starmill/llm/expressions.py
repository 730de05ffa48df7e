"""Shared helpers for operators implemented as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it in `body`. Spark's subexpression elimination doesn't apply to lambdas."""
    return transform(array(value), body)[0]
