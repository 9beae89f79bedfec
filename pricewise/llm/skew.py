"""Joins of rows with one row per group, where a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than this share of all rows are large; there are at most its inverse.
LARGE = 1 / 500


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each key and counts its rows in ``n``.

    Large groups stay where their rows are and are joined by a broadcast of at
    most 500 rows; only the rows of small groups are shuffled.
    """
    is_large = F.col("n") > total * LARGE
    large = groups.filter(is_large)
    here = rows.join(F.broadcast(large), key)
    moved = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(groups.filter(~is_large), key)
    return here.unionByName(moved)
