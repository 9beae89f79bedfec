"""How much text Spark sends to a Python worker at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Spark's own limit of 64 MB is held several times over by each worker and by the executor that feeds it.
BATCH = "8m"


def limit_batches(spark: SparkSession) -> None:
    """Let the session send texts to Python workers in batches of ``BATCH`` from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)
