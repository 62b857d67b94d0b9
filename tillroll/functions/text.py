"""String rules: values compare after removing trailing spaces, case-sensitively."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(col: str | Column, collation: str | None = None) -> Column:
    """Remove trailing spaces; NULL stays NULL and an all-space value becomes ''.

    With a ``collation`` the value also takes that collation, so later
    comparisons and groupings follow it (for example ignoring case).
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    return F.collate(trimmed, collation) if collation else trimmed


def equals(col: str | Column, value: str, collation: str | None = None) -> Column:
    """``col = value`` ignoring trailing spaces on both sides; NULL never matches."""
    return clean(col, collation) == F.lit(value.rstrip(" "))


def is_identified(col: str | Column = "customer_id") -> Column:
    """A customer id that is neither NULL nor blank."""
    c = clean(col)
    return c.isNotNull() & (c != F.lit(""))


def is_blank(col: str | Column = "customer_id") -> Column:
    """A customer id that is '' after removing trailing spaces (NULL is not blank)."""
    return clean(col) == F.lit("")
