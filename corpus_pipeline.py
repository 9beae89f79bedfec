"""The corpus pipeline: documents to token identifiers in five stages.

Each stage takes (spark, docs, data_dir) and returns what the next one works
on. ``run`` writes every stage's result as Parquet in a new folder under
``spark.checkpoint.dir`` and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.llm import byte_pairs, mixing, near_duplicates, quality_rules, repeated_passages
from pricewise.llm.batches import limit_batches
from pricewise.llm.row_keys import number_rows
from pricewise.llm.words import tokenizer_file
from pricewise.session import checkpoint_root, run_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept, each with a row key by which the next stages tell them apart."""
    limit_batches(spark)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return number_rows(quality_rules.keep_good(docs, quality_rules.fit_rules(docs, labels)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    limit_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go. n_chars follows the text."""
    limit_batches(spark)
    return repeated_passages.cut_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    limit_batches(spark)
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, token identifiers and the text decoded from them of every document, repeated ones included.

    Identifiers are written before they are decoded, so that no task holds two Python workers with a vocabulary each.
    """
    limit_batches(spark)
    checkpoint_root(spark)
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_documents(docs, ranks).select("doc_id", "source", "n_tokens", "token_ids")
    return byte_pairs.decode_documents(encoded.checkpoint(), ranks)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
