"""Ranked lexical search: the documents that share the rarest words with each query, exactly.

A document is a vector of impacts, one for each word that some query uses, and
a query is a vector of word weights; the score is their inner product. Vectors
are put in order of length and searched in buckets. No product exceeds the
product of the two lengths, so a bucket of vectors too short for a query is
skipped whole. In the others the query's heaviest coordinates bound what the
rest can add, and only documents that may still reach the best are scored, in
whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.session import checkpoint_root

#: Queries that are searched together; more are searched in turns, so what tasks are sent stays bounded.
QUERIES = 5000
#: Vectors of a bucket, and a query's heaviest coordinates that are tried before documents are scored.
BUCKET, HEAVY = 4096, 6
#: How strongly a document's length lowers its impacts, in percent.
LENGTH_SHARE = 75

#: Terms are runs of ASCII letters, digits and everything beyond ASCII; A-Z count as a-z.
_TERM = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM).split()


def term_weight(n_docs: int, df: int) -> int:
    """The weight of a term that ``df`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def impacts(tf: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each term counts for in its document, in billionths; ``length`` is the document's number of terms."""
    norm = 100 - LENGTH_SHARE + (LENGTH_SHARE * length * n_docs) // max(n_terms, 1)
    return (1_000_000_000 * tf) // (1000 * tf + 8 * norm)


@dataclass
class Query:
    """A query's term numbers by falling weight, their weights times occurrences, and the floor of its best scores."""

    ids: np.ndarray
    weights: np.ndarray
    floor: int = 1


class Bucket:
    """Document vectors searched together: their terms and impacts one after another, ``ends`` telling them apart."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, ends: np.ndarray, scale: np.ndarray) -> None:
        self.ids, self.values, self.ends = ids, values, ends
        self.starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
        # Both vectors carry the root of a term's weight, so that common terms lengthen neither much.
        self.scaled = values * scale[ids]
        self.squares = np.bincount(np.repeat(np.arange(len(ends)), ends - self.starts), self.scaled**2, len(ends))
        self.by_term = np.argsort(ids, kind="stable")
        self.doc = np.repeat(np.arange(len(ends)), ends - self.starts)[self.by_term]
        self.sorted_ids, self.sorted = ids[self.by_term], self.scaled[self.by_term]
        self.longest = math.sqrt(self.squares.max(initial=0))

    def candidates(self, query: Query, scale: np.ndarray) -> np.ndarray:
        """The documents whose score can reach the query's floor."""
        coordinates = query.weights / np.maximum(scale[query.ids], 1e-9)
        least = query.floor * (1 - 1e-9)
        if math.sqrt((coordinates**2).sum()) * self.longest < least:
            return np.zeros(0, dtype=np.int64)
        heavy = np.argsort(-coordinates, kind="stable")[:HEAVY]
        known, used = np.zeros(len(self.ends)), np.zeros(len(self.ends))
        for term, weight in zip(query.ids[heavy], coordinates[heavy]):
            a, b = np.searchsorted(self.sorted_ids, (term, term + 1))
            known[self.doc[a:b]] += weight * self.sorted[a:b]
            used[self.doc[a:b]] += self.sorted[a:b] ** 2
        rest = math.sqrt(max((coordinates**2).sum() - (coordinates[heavy] ** 2).sum(), 0))
        # The margin covers the rounding of squares that cancel.
        left = np.sqrt(np.maximum(self.squares - used, 0) + 1e-9 * self.squares)
        return np.flatnonzero(known + rest * left >= least)

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``weights`` has the query's weight of every term."""
        counts = self.ends[docs] - self.starts[docs]
        total = np.concatenate(([0], np.cumsum(counts)))
        at = np.repeat(self.starts[docs] - total[:-1], counts) + np.arange(total[-1])
        sums = np.concatenate(([0], np.cumsum(weights[self.ids[at]] * self.values[at])))
        return sums[total[1:]] - sums[total[:-1]]


def search_bucket(bucket: Bucket, queries: list[Query], scale: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the documents among its best ``k`` of the bucket or equal to the last of them, and their scores.

    The floors of ``queries`` rise to the k-th best score found.
    """
    found, weights = [], np.zeros(len(scale), dtype=np.int64)
    for query in queries:
        docs = bucket.candidates(query, scale)
        weights[query.ids] = query.weights
        scores = bucket.scores(docs, weights)
        weights[query.ids] = 0
        if len(scores) > k:
            query.floor = max(query.floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        reach = scores >= query.floor
        found.append((docs[reach], scores[reach]))
    return found


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id (as text, which stays exact in pandas), n (its number of terms), and the numbers and occurrences of its terms that are in ``vocabulary``."""

    @F.pandas_udf("n bigint, ids binary, tf binary")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = vocabulary.get
        for texts in batches:
            rows = []
            for text in texts:
                words = terms(text)
                ids, tf = np.unique([i for i in map(number, words) if i is not None], return_counts=True)
                rows.append((len(words), ids.astype("<i4").tobytes(), tf.astype("<i8").tobytes()))
            yield pd.DataFrame(rows, columns=["n", "ids", "tf"])

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), counted("text").alias("p")).select("doc_id", "p.*")


def _document_counts(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms of the queries."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df = np.zeros(size, dtype=np.int64)
        for rows in batches:
            df += np.bincount(np.frombuffer(b"".join(rows["ids"]), dtype="<i4"), minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(df), "df": df[df > 0]})

    df = np.zeros(size, dtype=np.int64)
    for r in postings.select("ids").mapInPandas(counted, "term int, df bigint").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[r.term] = r.df
    return df


def _search(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """item_id, doc_id and score of candidates for the best ``k`` documents of some queries, all of the best among them."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, words in items for t in words}))}
    postings = _postings(docs, vocabulary).filter("n > 0").checkpoint()
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.array([term_weight(n_docs, int(df)) for df in _document_counts(postings, len(vocabulary))], dtype=np.int64)
    scale = np.sqrt(weight.astype(float))

    def with_length(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids = [np.frombuffer(x, dtype="<i4") for x in rows["ids"]]
            value = [impacts(np.frombuffer(tf, dtype="<i8"), n, n_docs, n_terms) for tf, n in zip(rows["tf"], rows["n"].to_numpy())]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(object), "ids": rows["ids"], "impacts": [v.astype("<i4").tobytes() for v in value],
                "length": [math.sqrt(((v * scale[i]) ** 2).sum()) for v, i in zip(value, ids)]})

    vectors = postings.filter(F.length("ids") > 0).mapInPandas(
        with_length, "doc_id string, ids binary, impacts binary, length double").filter("length > 0").checkpoint()

    def search(floors: dict[int, int]):
        def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            queries = []
            for i, (_, words) in enumerate(items):
                times = Counter(vocabulary[t] for t in words)
                ids = np.array(list(times), dtype=np.int64)
                queries.append(Query(ids, weight[ids] * np.array(list(times.values()), dtype=np.int64), floors.get(i, 1)))
            for rows in batches:
                for start in range(0, len(rows), BUCKET):
                    part = rows.iloc[start : start + BUCKET]
                    ends = np.cumsum([len(x) // 4 for x in part["ids"]])
                    join = lambda c: np.frombuffer(b"".join(part[c]), dtype="<i4").astype(np.int64)
                    found = search_bucket(Bucket(join("ids"), join("impacts"), ends, scale), queries, scale, k)
                    doc_ids = part["doc_id"].to_numpy(object)
                    yield pd.concat([pd.DataFrame({"query": i, "doc_id": doc_ids[docs], "score": scores})
                                     for i, (docs, scores) in enumerate(found) if len(docs)]
                                    or [pd.DataFrame({"query": [], "doc_id": [], "score": []})]).astype({"doc_id": object})
        return solve

    result = "query int, doc_id string, score bigint"
    # The longest vectors come first: their scores set floors from which every bucket is searched.
    least = vectors.select("length").orderBy(F.desc("length")).limit(BUCKET).agg(F.min("length")).first()[0]
    first = vectors.filter(F.col("length") >= (least or 0)).mapInPandas(search({}), result)
    place = Window.partitionBy("query").orderBy(F.desc("score"))
    floors = {r.query: r.score for r in first.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") == k).collect()}
    parts = -(-n_docs // (4 * BUCKET)) or 1
    in_order = vectors.repartitionByRange(parts, F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length"))
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query int, item_id bigint")
    return in_order.mapInPandas(search(floors), result).join(F.broadcast(names), "query").select(
        "item_id", F.col("doc_id").cast("bigint").alias("doc_id"), "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for every item (item_id, text).

    Only documents with a score above 0 are returned. Equal scores go to the
    smaller doc_id, missing ones last. Every row of ``docs`` is a document of
    its own. Rows of ``items`` that share an item_id are one query with the
    words of all their different texts; items without an id, and null or empty
    texts on either side, find nothing. Other columns are neither read nor returned.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    asked = items.filter("item_id is not null and text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    turns = -(-asked.select("item_id").distinct().count() // QUERIES)
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for turn in range(turns):
        queries: dict[int, list[bytes]] = {}
        for r in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect():
            queries.setdefault(r.item_id, []).extend(terms(r.text))
        some = sorted((item, words) for item, words in queries.items() if words)
        if some:
            found = found.union(_search(docs, some, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
