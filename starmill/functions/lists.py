"""Helpers for delimited strings such as 'Food, Bars'. Elements are never trimmed or case-folded."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    isnotnull,
    lit,
    split,
)

SEPARATOR = ", "


def split_list(packed: Column | str, separator: str = SEPARATOR) -> Column:
    """Split a delimited string, preserving order, duplicates and empty elements. Return null for null input."""
    return split(packed, re.escape(separator))


def distinct_pieces(packed: Column | str, separator: str = SEPARATOR) -> Column:
    """Return the distinct non-empty elements of a delimited string."""
    return array_remove(array_distinct(split_list(packed, separator)), "")


def contains_any(
    packed: Column | str, allowed: Iterable[str], separator: str = SEPARATOR
) -> Column:
    """Check whether any element is in `allowed`. Return false for null input."""
    allowed_array = array(*map(lit, allowed)).cast("array<string>")
    return isnotnull(packed) & arrays_overlap(
        split_list(packed, separator), allowed_array
    )
