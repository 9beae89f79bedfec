"""The operators applied to the tables of a folder with their production settings.

Every job reads whole tables and takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import (
    backoff_model,
    byte_pairs,
    language,
    lexical_search,
    mixing,
    near_duplicates,
    neighbour_quality,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
    vector_search,
    whitening,
)
from pricewise.llm.batches import limit_batches
from pricewise.llm.samples import held_out
from pricewise.llm.words import tokenizer_file


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents exceed a context of 2,048 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's identifiers and of the text decoded from them."""
    return byte_pairs.round_trip_digests(
        table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the rules learned from the labels keep it."""
    docs = table(spark, data_dir, "documents")
    return quality_rules.judge(docs, quality_rules.fit_rules(docs, table(spark, data_dir, "labels")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.similar_documents(table(spark, data_dir, "documents"), width=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    drawn = mixing.draw_copies(table(spark, data_dir, "documents"))
    return drawn.withColumn("taken", F.col("copies") * F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document or place has, and the sentences cut."""
    cut = repeated_passages.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("_spans").isNotNull().alias("repeats_removed"), F.col("_spans").alias("removed_spans"),
                      "text")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, by its most similar labelled ones."""
    return neighbour_quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = vector_search.whole_vectors(table(spark, data_dir, "embeddings"))
    return vector_search.best_products(vectors, F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.predict_languages(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are toxic, and in what way."""
    return toxicity.find_toxic(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best, as a leak of the benchmark would."""
    limit_batches(spark)
    return lexical_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is under a language model learned from six sevenths of them."""
    limit_batches(spark)
    docs, apart = table(spark, data_dir, "documents"), held_out("doc_id", 7, 2)
    model = backoff_model.fit(docs.filter(~apart))
    return backoff_model.score(docs, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, each scaled to variance 1."""
    return whitening.whiten(whitening.whole_entries(table(spark, data_dir, "embeddings")))
