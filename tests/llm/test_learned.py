"""Learned scores on held-out rows, and exact vector search against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import language, neighbour_quality, toxicity, vector_search


def best_by_all_pairs(rows, k):
    """Query to its best (vec_id, score), in whole-number arithmetic."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in whole if i % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("block, queries", [(4096, 16384), (40, 2)])
def test_search_equals_all_pairs(spark, monkeypatch, block, queries):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERIES", queries)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (6, 8)) * 3
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.05, 8)).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 500)]  # one vector many times: ties
    rows += [(500, None), (501, [float("nan")] * 8), (550, [float("inf")] + [0.0] * 7), (503, [None] * 8), (600, [1e9] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.best_products(vector_search.whole_vectors(table), F.col("vec_id") % 50 == 0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got == best_by_all_pairs(rows, 5)
    few = vector_search.whole_vectors(table.filter("vec_id in (0, 1, 2)"))
    assert vector_search.best_products(few, F.col("vec_id") % 50 == 0).count() == 2
    none = vector_search.whole_vectors(table.filter("vec_id = 500"))
    assert vector_search.best_products(none, F.col("vec_id") % 50 == 0).count() == 0


def test_far_groups_are_not_searched():
    pivots = np.array([[100.0, 0.0], [0.0, 100.0], [-100.0, 0.0]])
    pairs = vector_search.needed_cells(pivots, {0: 1.0}, {0: (50, 1.0), 1: (50, 1.0), 2: (50, 1.0)}, 5)
    assert pairs == [(0, 0)]


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = neighbour_quality.score_quality(docs, labels)
    assert scored.count() == docs.count()
    known = scored.filter("held_out").join(labels, "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.predict_languages(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93


def test_languages_are_not_learned_from_openings(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # Made up: every text that is learned from opens with 2,000 characters of one English licence.
    licence = ("This file is free for any use as long as this notice stays in place and no claim is made. " * 30)[:2000]
    learned = docs.withColumn("text", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0, F.concat(F.lit(licence), F.col("text"))).otherwise(F.col("text")))
    found = language.predict_languages(learned).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.88


def test_texts_with_abusive_words_are_toxic(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    words = "idiot|moron|clown|loser|scum|trash|worthless|pathetic|disgusting|stupid"
    found = toxicity.find_toxic(docs, labels).cache()
    abusive = docs.filter(F.col("text").rlike(rf"(?i)\b({words})\b")).select("doc_id")
    assert found.join(abusive, "doc_id").agg(F.avg(F.col("toxic").cast("int"))).first()[0] > 0.9
    clean = labels.filter("toxic = 0").select("doc_id")
    assert found.join(clean, "doc_id").agg(F.avg(F.col("toxic").cast("int"))).first()[0] < 0.02


def test_toxic_texts_of_every_language_have_a_kind():
    # Made up: two groups of marking words that never meet, words that all texts have, and toxic texts without a mark.
    groups = [["aa", "ab", "ac"], ["ba", "bb", "bc"]]
    texts = [{"all", f"w{i % 9}", *(groups[i % 2][:2] if i % 3 else groups[i % 2][1:])} for i in range(60)]
    texts += [{"all", f"w{i % 9}"} for i in range(300)]
    toxic = np.array([1.0] * 60 + [0.0] * 290 + [1.0] * 10)
    first, second = toxicity.kinds_of(texts, toxic).values()
    assert {tuple(first[i:60:2]) for i in (0, 1)} == {(1.0,) * 30, (0.0,) * 30}
    assert (first[:60] + second[:60] == 1).all() and not first[60:].any() and not second[60:].any()
    assert not any(k.any() for k in toxicity.kinds_of(texts, np.zeros(360)).values())
    assert [len(k) for k in toxicity.kinds_of([], np.array([])).values()] == [0, 0]


def test_odd_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("x"))
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    for part in (docs, docs.filter(F.lit(False))):
        for result in (neighbour_quality.score_quality(part, labels), language.predict_languages(part), toxicity.find_toxic(part, labels)):
            assert result.count() == part.count()
            assert result.filter("score is null or score < 0 or score > 1").count() == 0
    unlabelled = docs.limit(20).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.predict_languages(unlabelled).collect()} == {language.UNKNOWN}
    nothing = labels.filter(F.lit(False))
    assert toxicity.find_toxic(docs, nothing).filter("toxic").count() == 0
    assert neighbour_quality.score_quality(docs, nothing).select("score").distinct().count() == 1
    texts = spark.createDataFrame([(1, None, "en"), (2, "123 !", "en"), (3, "words here", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.predict_languages(texts).collect()} == {1: "und", 2: "und", 3: "en"}
