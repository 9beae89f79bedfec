"""Held-out parts and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id's text falls into the given part; a null id is held out."""
    ident = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(ident.cast("string").cast("binary")) % parts == part, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text and ``label`` of at most ``rows`` labelled documents, chosen by a hash of doc_id."""
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumnRenamed("_label", label)
