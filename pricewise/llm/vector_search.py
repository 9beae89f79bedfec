"""Exact search for the vectors with the largest inner products, as a Voronoi join.

Queries and data are grouped by their nearest pivot. From each group's size
and radius follow bounds on every product between two groups: how many data
vectors surely reach a score, and which groups cannot reach it. Queries are
sent only to groups that can hold one of their best, and solved there in blocks
of bounded size on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, and about how many data vectors and queries one call compares.
PIVOTS, BLOCK, QUERIES = 32, 4096, 16384


def whole_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """vec_id and the components as whole numbers, without vectors that are null or hold null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull()).filter(finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those outside a long's range become its limits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
    return np.clip(whole(a) @ whole(b).T, -(2**63), 2**63 - 1).astype(np.int64)


def _cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the nearest pivot and the distance to it."""

    @F.pandas_udf("cell int, away double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in batches:
            x = _matrix(part, pivots.shape[1])
            cell = (x @ pivots.T * 2 - (pivots**2).sum(1)).argmax(1)
            yield pd.DataFrame({"cell": cell.astype("int32"), "away": np.linalg.norm(x - pivots[cell], axis=1)})

    return vectors.withColumn("c", nearest("v")).select("vec_id", "v", "c.cell", "c.away")


def needed_cells(pivots: np.ndarray, queries: dict[int, float], data: dict[int, tuple[int, float]], k: int) -> list[tuple[int, int]]:
    """Pairs of query cell and data cell that may share a best-k pair, from radii and counts."""
    pairs = []
    for i, reach in queries.items():
        cells = np.array(list(data))
        count, radius = np.array(list(data.values())).T
        centre = pivots[cells] @ pivots[i]
        slack = np.linalg.norm(pivots[i]) * radius + reach * np.linalg.norm(pivots[cells], axis=1) + reach * radius
        slack += 1e-9 * (np.abs(centre) + slack) + 1e-6
        surely = np.argsort(-(centre - slack))
        # One more than k, as a query may be among the vectors itself.
        enough = np.searchsorted(np.cumsum(count[surely]), k + 1)
        floor = (centre - slack)[surely[enough]] if enough < len(cells) else -np.inf
        pairs += [(i, int(c)) for c in cells[centre + slack >= floor]]
    return pairs


def best_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of every query with other rows.

    ``vectors`` has vec_id and ``v`` (see :func:`whole_vectors`). Equal scores
    go to the smaller vec_id. Rows with a query's own id are not its
    candidates. Of rows that share an id only the one with the smallest vector counts.
    """
    spark = vectors.sparkSession
    vectors = vectors.groupBy("vec_id").agg(F.min("v").alias("v"))
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    pivots = np.unique(_matrix(pd.Series([r.v for r in chosen], dtype="object"), width), axis=0) if chosen else np.zeros((1, width))
    placed = _cells(vectors, pivots)
    stats = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("away").alias("r"), F.max(F.when(is_query, F.col("away"))).alias("reach"),
        F.count_if(is_query).alias("queries")).collect()
    pairs = needed_cells(pivots, {r.cell: r.reach for r in stats if r.reach is not None},
                         {r.cell: (r.n, r.r) for r in stats}, k)
    # A row for each cell and each needed pair of cells: their number depends on the pivots alone.
    asking = {r.cell: r.queries for r in stats}
    load = {r.cell: sum(asking[home] for home, cell in pairs if cell == r.cell) for r in stats}
    split = F.broadcast(spark.createDataFrame(
        [(r.cell, -(-r.n // BLOCK), -(-load[r.cell] // QUERIES)) for r in stats if load[r.cell]], "cell int, blocks int, parts int"))
    plan = F.broadcast(spark.createDataFrame(pairs, "home int, cell int"))
    block_of = lambda ident, blocks: F.pmod(F.xxhash64(ident), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    # In each cell every part of the queries that need it meets every block of its data.
    data = placed.join(split, "cell").select("cell", every("parts").alias("part"), block_of("vec_id", "blocks").alias("block"), "vec_id", "v")
    asked = placed.filter(is_query).select(F.col("cell").alias("home"), F.col("vec_id").alias("query_id"), F.col("v").alias("query"))
    queries = asked.join(plan, "home").join(split, "cell").select(
        "cell", block_of("query_id", "parts").alias("part"), every("blocks").alias("block"), "query_id", "query")

    def solve(query: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        out = []
        near = near.sort_values("vec_id")
        ids, x = near["vec_id"].to_numpy(), _matrix(near["v"], width)
        for start in range(0, len(query) if len(near) else 0, 512):
            part = query.iloc[start : start + 512]
            for own, scores in zip(part["query_id"], products(_matrix(part["query"], width), x)):
                other = ids != own
                candidates, scores = ids[other], scores[other]
                if len(scores) > k:
                    reach = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                    candidates, scores = candidates[reach], scores[reach]
                best = np.argsort(~scores, kind="stable")[:k]  # ~ turns the order round without overflow
                out.append(pd.DataFrame({"query_id": own, "vec_id": candidates[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    group = ("cell", "part", "block")
    local = queries.groupBy(*group).cogroup(data.groupBy(*group)).applyInPandas(
        solve, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = local.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
