"""Postcode prefixes and address presence flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix(col: Column | str, n: int) -> Column:
    """The first ``n`` characters, by position only; shorter text stays whole."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)


def presence_flag(col: Column | str) -> Column:
    """1 when the value is not null (empty text counts as present), else 0."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull().cast("int")
