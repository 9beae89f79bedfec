"""A key of its own for every row, as ids of documents may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.session import checkpoint_root

#: The column with the keys.
ROW_KEY = "_row_key"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with new row keys. They hold from when the result is written or checkpointed."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as it is if it has row keys, else a numbered checkpoint of it."""
    if ROW_KEY in docs.columns:
        return docs
    checkpoint_root(docs.sparkSession)
    return number_rows(docs).checkpoint()
