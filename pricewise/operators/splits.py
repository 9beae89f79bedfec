"""Time splits, keyed train/validation splits, keyed samples and bounded extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.functions.hashing import keep_fraction, keyed_bucket


def split_label(year: Column, train_to=presets.TRAIN_TO, test_year=presets.TEST_YEAR) -> Column:
    """'history' up to ``train_to``, 'test' for ``test_year``, 'future' after; null year gives null."""
    return (
        F.when(year <= F.lit(train_to), F.lit("history"))
        .when(year == F.lit(test_year), F.lit("test"))
        .when(year > F.lit(test_year), F.lit("future"))
    )


def time_split(df: DataFrame, col: str = "year", train_to=presets.TRAIN_TO, test_year=presets.TEST_YEAR) -> DataFrame:
    """Add ``split`` and drop rows with a null year, which belong to no split."""
    return df.filter(F.col(col).isNotNull()).withColumn("split", split_label(F.col(col), train_to, test_year))


def keyed_split(df: DataFrame, key: str = "transaction_id", train_fraction: float = 0.8,
                salt: str = presets.SPLIT_SALT, names=("train", "validation")) -> DataFrame:
    """Add ``bucket`` and ``split`` from a keyed hash: stable under any partitioning."""
    b = keyed_bucket(key, salt)
    return df.withColumn("bucket", b).withColumn(
        "split", F.when(keep_fraction(F.col("bucket"), train_fraction), F.lit(names[0])).otherwise(F.lit(names[1]))
    )


def keyed_sample(df: DataFrame, fraction: float, key: str = "transaction_id", salt: str = presets.TUNING_SAMPLE_SALT,
                 bucket_col: str = "bucket") -> DataFrame:
    """Rows whose keyed bucket falls below ``fraction``; nested for growing fractions."""
    return df.withColumn(bucket_col, keyed_bucket(key, salt)).filter(keep_fraction(F.col(bucket_col), fraction))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Seeded random split; reproducible only for the same partitioning. Prefer :func:`keyed_split`."""
    return df.randomSplit(list(weights), seed)


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample; reproducible only for the same partitioning. Prefer :func:`keyed_sample`."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def head_rows(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first ``n`` rows of a total order, planned as a distributed top-k."""
    return df.orderBy(*order_by).limit(n)


def top_k(df: DataFrame, by: str, k: int, tie_break=()) -> DataFrame:
    """The ``k`` largest rows by ``by``, ties broken by ``tie_break``."""
    return df.orderBy(F.desc(by), *tie_break).limit(k)


def full_order(cols, nulls_first: bool = True) -> list[Column]:
    """Ascending sort keys over ``cols``, every key with the same null placement."""
    fn = F.asc_nulls_first if nulls_first else F.asc_nulls_last
    return [fn(c) for c in cols]
