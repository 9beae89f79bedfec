"""Ranked lexical search and whitening against brute-force versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np

from pricewise.llm.lexical_search import Bucket, Query, best_documents
from pricewise.llm.whitening import whiten, whole_entries

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(docs, items, k):
    """Scores of every document with every item, from the definition."""
    words = {i: TERM.findall((text or "").translate(UPPER)) for i, text in docs}
    words = {i: w for i, w in words.items() if w}
    n, total = len(words), sum(map(len, words.values()))
    df = Counter(t for w in words.values() for t in set(w))
    best = []
    for item, text in items:
        scores = []
        for i, w in words.items():
            tf, m = Counter(w), 25 + 75 * len(w) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(UPPER)))
            scores.append((-score, i))
        best += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return best


def made_up_texts(rows, seed=5):
    rng = random.Random(seed)
    vocabulary = ["the", "Of", "naïve", "ÉCOLE", "x1"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    return [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 30, 200]))) for _ in range(rows)]


def test_search_equals_scoring_every_document(spark):
    texts = made_up_texts(300)
    docs = list(enumerate(texts + [None, "", " -- ", texts[0], texts[0], texts[1].upper(), "the " * 30000], 1))
    items = [(7, "W3 w9, w9; the école!"), (8, texts[0]), (9, None), (10, "unseen"), (11, ""), (12, "the"), (13, "ÉCOLE x1_x1")]
    found = best_documents(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5),
                           spark.createDataFrame(items, "item_id bigint, text string"), 10)
    assert sorted(map(tuple, found.collect())) == by_hand(docs, items, 10)


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a b"), (2**60 + 1, "a b"), (None, "a")], "doc_id bigint, text string").selectExpr("*", "1 as score", "2 as ids")
    items = spark.createDataFrame([(5, "a"), (5, "a"), (5, "b"), (None, "a")], "item_id bigint, text string")
    rows = best_documents(docs, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in rows] == [(5, 1, 2**60 + 1), (5, 2, 2**60 + 1), (5, 3, None)]
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0


def test_short_vectors_are_skipped():
    bucket = Bucket(np.array([0, 1]), np.array([10, 3]), np.array([1, 2]), np.array([2.0, 2.0]))
    query = Query(np.array([0]), np.array([4]))
    assert bucket.candidates(query, np.array([2.0, 2.0])).tolist() == [0]
    query.floor = 41
    assert bucket.candidates(query, np.array([2.0, 2.0])).tolist() == []


def test_whitened_values(spark):
    rng = np.random.default_rng(3)
    near = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 40
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + [(500, near[0].tolist())] * 50
    odd = [(900, None), (901, [1.0, None, 2.0, 3.0, 4.0, 5.0]), (902, [math.nan] * 6), (903, [math.inf] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(4)
    found = whiten(whole_entries(table)).collect()
    assert len(found) == 4 * 250

    x = np.floor(256 * near).astype(int)
    sums, n = [sum(map(int, c)) for c in x.T], len(x)
    exact = [[float(Fraction(sum((n * int(a) - sums[i]) * (n * int(b) - sums[j]) for a, b in zip(x[:, i], x[:, j])), n**3))
              for j in range(6)] for i in range(6)]
    values, axes = np.linalg.eigh(np.array(exact))
    for r in found:
        if r.vec_id < 200:
            k, own = 6 - r.component, x[r.vec_id]
            assert r.n == n and r.deviation == sum((n * int(a) - s) ** 2 for a, s in zip(own, sums))
            assert math.isclose(abs(r.whitened), abs((own - x.mean(0)) @ axes[:, k]) / math.sqrt(values[k]), rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(r.explained, values[k] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2**60 + 1, [2.0, 3.0]), (None, [2.0])], "vec_id bigint, embedding array<double>")
    rows = whiten(whole_entries(same.filter("vec_id > 0"))).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [(1, 0, None, 0.0, None)] * 4
    shorter = whiten(whole_entries(same)).collect()
    assert {r.vec_id for r in shorter} == {1, 2**60 + 1, None} and {r.component for r in shorter} == {1, 2} and all((r.whitened is None) == (r.component == 2) for r in shorter)
    assert whiten(whole_entries(same.limit(0))).count() == 0


def test_whitening_of_huge_entries(spark):
    rows = [(1, [2.0**53, 1.0]), (2, [-(2.0**53), 0.0]), (3, [0.0, 5.0]), (4, [1e300, 0.0])]
    found = whiten(whole_entries(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))).collect()
    assert {r.vec_id for r in found} == {1, 2, 3} and {r.n for r in found} == {3}
    assert {r.deviation for r in found if r.vec_id == 1} == {None} and all(abs(r.identity_error) < 1e-6 for r in found)
