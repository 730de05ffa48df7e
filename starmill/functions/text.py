"""Column expressions for text processing and row hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substring,
    when,
)

ELLIPSIS = "..."


def strip_line_feeds(text: Column | str) -> Column:
    """Remove line feeds (U+000A). Carriage returns and all other characters are preserved."""
    return replace(text, lit("\n"))


def truncate_text(text: Column, width: int) -> Column:
    """Truncate text to `width` code points for display, ending it with '...' if it was too long."""
    truncated = concat(substring(text, 1, width - len(ELLIPSIS)), lit(ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)


def normalize_name(text: Column | str) -> Column:
    """Lowercase the text and remove all whitespace, so that inconsistently formatted names compare equal."""
    return lower(regexp_replace(text, r"[\s\p{Z}]", ""))


def words(text: Column | str) -> Column:
    """Tokenize the full text into lowercase words, keeping inner hyphens and apostrophes. Null is treated as empty."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"\p{L}++(?:['-]\p{L}++)*+"), 0
    )


def row_digest(*columns: str) -> Column:
    """Compute a 128-bit hash of scalar columns, as the first 32 hex digits of their SHA-256.

    Values are length-prefixed so that nulls, empty strings and shifted column boundaries all hash differently.
    """
    strings = (col(name).cast("string") for name in columns)
    prefixed = (
        coalesce(concat(octet_length(s).cast("string"), lit(":"), s), lit("-"))
        for s in strings
    )
    return substring(sha2(concat(*prefixed), 256), 1, 32)
