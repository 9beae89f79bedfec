"""Keyed hash buckets for reproducible splits and samples.

A row's bucket depends only on a salt and its key, never on partitioning or
row order, so a split or sample drawn on one cluster is the same on another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise import presets


def keyed_bucket(key: Column | str, salt: str, buckets: int = presets.BUCKETS) -> Column:
    """MD5 of ``salt + key`` (UTF-8), first 8 hex digits as an unsigned int, mod ``buckets``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), k))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")


def keep_fraction(bucket: Column, fraction: float, buckets: int = presets.BUCKETS) -> Column:
    """True when the bucket falls below ``fraction`` of the bucket range."""
    return bucket < F.lit(int(round(fraction * buckets)))
