"""Parquet tables and CSV reports.

Writers refuse an existing path. :func:`replace_table` writes a table anew in a
folder of its own and then points readers to it, so an earlier one is replaced
without being deleted under a job that still reads it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricewise.session import publish, published


def replace_table(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder below ``path``, which readers of ``path`` get once it returns; an error changes nothing for them."""
    folder = f"{path}/{uuid.uuid4().hex}"
    write(folder)
    publish(spark, f"{path}/_current", folder)
    return folder


def current_folder(spark: SparkSession, path: str) -> str:
    """Where the files of the table at ``path`` are: the folder last put there by :func:`replace_table`, or ``path`` itself."""
    return published(spark, f"{path}/_current") or path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with partition discovery; filters on partition columns prune folders."""
    return spark.read.parquet(current_folder(spark, path))


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core.

    A small input (one file, one row group) scans as a single task, and every
    narrow step before the first shuffle would run on one core. A round-robin
    repartition spreads it; an input that already has a partition per core,
    as any large table does, is left as it is. Filters and column pruning
    still reach the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def append_rows(df: DataFrame, path: str, part: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, in folders by the column ``part``."""
    cluster_by_keys(df, (part,)).write.mode("append").partitionBy(part).parquet(path)


def cluster_by_keys(df: DataFrame, keys=("year", "property_type"), n: int | None = None) -> DataFrame:
    """Route the rows of each output folder to few tasks before a partitioned write.

    With ``n`` the rows are hash-partitioned on ``keys`` into ``n`` partitions.
    Without it a rebalance hint lets adaptive execution split large keys into
    several tasks, so a key holding a third of the rows does not land on one.
    """
    if n is not None:
        return df.repartition(n, *keys)
    return df.hint("rebalance", *keys)


def write_partitioned(df: DataFrame, path: str, keys=("year", "property_type")) -> int:
    """Write a folder-partitioned Parquet table and return the number of rows written.

    The tasks that write the rows count them; Spark takes each such task's count
    once, even when a task or an earlier shuffle is run again.
    """
    sent = Observation()
    rows = cluster_by_keys(df, keys).observe(sent, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("errorifexists").partitionBy(*keys).parquet(path)
    return sent.get.get("rows", 0)


def write_features(df: DataFrame, path: str, partition_by=("year",)) -> None:
    """Write a feature table, partitioned by year so time splits prune folders."""
    w = cluster_by_keys(df, partition_by).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def export_report(df: DataFrame, path: str, order_by=None) -> None:
    """Write a bounded report or extract as one CSV file with a header.

    The rows are gathered by a shuffle into one partition, so the work before
    it (a scan and filter, say) stays parallel and only the write is a single
    task; a narrow ``coalesce(1)`` would pull that work into the one task too.
    ``order_by`` restores a report's order inside the partition.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    (one.write.mode("errorifexists").option("header", "true").option("quote", '"').option("escape", '"').csv(path))


def vector_text(col: str) -> F.Column:
    """An array column as text, for CSV exports."""
    return F.concat(F.lit("["), F.array_join(F.transform(F.col(col), lambda x: x.cast("string")), ","), F.lit("]"))
