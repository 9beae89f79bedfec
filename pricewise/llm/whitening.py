"""Whitening of vectors: their leading principal components, each scaled to variance 1.

Covariances come from squares alone. Spark adds up, in whole numbers, the
squares of every centred dimension and of every sum of two dimensions; half
of what the variance of a sum exceeds the two variances by is their
covariance. The matrix has one row a dimension whatever the number of
vectors, so its eigenvectors are found in the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.session import checkpoint_root

#: Vectors whose squares a task adds up at a time.
BLOCK = 1024
_LONG = 2**63 - 1


def whole_entries(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """vec_id and ``x``, the entries as longs: the floor of ``scale`` times each.

    Vectors that are null, or hold an entry that is null, not finite or beyond a long's range, are left out.
    """
    entry = lambda c: F.floor(c.cast("double") * scale)
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**62 / scale, F.lit(False)) & ~F.isnan(c))
    return vectors.filter(F.col(vector).isNotNull()).filter(fits).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(vector, entry).cast("array<bigint>").alias("x"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of longs; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """``x`` as longs where sums up to ``largest`` fit them, else as Python's unbounded integers."""
    return x if largest <= _LONG else x.astype(object)


def covariance(fit: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors ``x``, the sums of their dimensions and the exact covariance matrix, rounded once.

    Every entry is centred by the whole number below its mean before it is
    squared; what that leaves of the mean is taken off exactly at the end.
    """
    total = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
    n, sums = fit.count(), [0] * width
    for r in total.collect():
        sums[r.i] = int(r.s)
    if not n:
        return 0, sums, np.zeros((width, width))
    centre = np.array([s // n for s in sums], dtype=np.int64)
    first, second = np.triu_indices(width)

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        added = np.zeros(len(first), dtype=object)
        for rows in batches:
            for start in range(0, len(rows), BLOCK):
                x = _matrix(rows["x"].iloc[start : start + BLOCK], width)
                most = max(abs(int(x.max(initial=0)) - int(centre.min())), abs(int(x.min(initial=0)) - int(centre.max())))
                x = _exact(x, 4 * BLOCK * most * most) - centre
                for i in range(width):
                    of = slice(i * width - i * (i - 1) // 2, (i + 1) * width - i * (i + 1) // 2)
                    # The sum of a dimension with itself stands for the dimension alone.
                    pair = x[:, i : i + 1] + x[:, i:]
                    pair[:, 0] = x[:, i]
                    added[of] += (pair * pair).sum(0).astype(object)
        yield pd.DataFrame({"pair": np.arange(len(first)), "square": list(map(str, added))})

    square = fit.mapInPandas(squares, "pair int, square string").groupBy("pair").agg(
        F.sum(F.col("square").cast("decimal(38,0)")).cast("string").alias("s")).collect()
    left = [s - n * int(c) for s, c in zip(sums, centre)]
    spread: dict[tuple[int, int], int] = {}
    for r in square:
        i, j = int(first[r.pair]), int(second[r.pair])
        spread[i, j] = n * int(r.s) - (left[i] if i == j else left[i] + left[j]) ** 2
    matrix = np.zeros((width, width))
    for (i, j), both in spread.items():
        shared = 2 * both if i == j else both - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = float(Fraction(shared, 2 * n * n))
    return n, sums, matrix


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error for every row of ``vectors`` (vec_id, x).

    Components are fitted on each distinct vector once, so repeated vectors
    do not weigh more, and are numbered from 1 by falling variance. n is the
    number of distinct vectors, deviation the exact squared distance of a
    vector from their mean times n squared, null beyond a long's range.
    explained is a component's share of all variance. identity_error tells how
    far the covariance of the whitened values is from the identity. Shorter
    vectors count as ending in zeros. There are no more components than dimensions; those
    along which nothing varies have null whitened values and explain 0.
    """
    checkpoint_root(vectors.sparkSession)
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    result = "vec_id string, component int, n bigint, deviation bigint, whitened double, explained double"
    if not width:
        return vectors.sparkSession.createDataFrame([], result.replace("string", "bigint") + ", identity_error double")
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x")))
    fit = vectors.select(padded.alias("x")).distinct().checkpoint()
    n, sums, matrix = covariance(fit, width)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varies = values > width * np.finfo(float).eps * max(values[0], 0)
    share = np.where(varies, values / max(np.trace(matrix), 1e-300), 0.0)
    centre, left = np.array([s // n for s in sums], dtype=np.int64), np.array([s % n for s in sums], dtype=np.int64)

    def project(x: np.ndarray) -> np.ndarray:
        off = (x - centre) - left / n
        return np.where(varies, off @ axes / np.sqrt(np.where(varies, values, 1)), np.nan)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, mean, moment = 0, np.zeros(varies.sum()), np.zeros((varies.sum(),) * 2)
        for rows in batches:
            if len(rows):
                w = project(_matrix(rows["x"], width))[:, varies]
                own = w.mean(0)
                away, more = own - mean, count + len(w)
                moment += (w - own).T @ (w - own) + np.outer(away, away) * count * len(w) / more
                mean, count = mean + away * len(w) / more, more
        yield pd.DataFrame({"n": [count], "mean": [mean.tolist()], "moment": [moment.ravel().tolist()]})

    # The covariance of all parts, from each part's own and how far its mean lies from the common one.
    parts = fit.mapInPandas(products, "n bigint, mean array<double>, moment array<double>")
    sides = int(varies.sum())
    pairs = [(i, j) for i in range(sides) for j in range(i, sides)]
    mean = [F.sum(F.col("n") * F.col("mean")[i]) / n for i in range(sides)]
    within = parts.agg(*(m.alias(f"m{i}") for i, m in enumerate(mean)), *(
        (F.sum(F.col("moment")[i * sides + j] + F.col("n") * F.col("mean")[i] * F.col("mean")[j]) / n).alias(f"c{i}_{j}")
        for i, j in pairs)).first() if sides else None
    error = max((abs(within[f"c{i}_{j}"] - within[f"m{i}"] * within[f"m{j}"] - (i == j)) for i, j in pairs), default=None)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(values)
        for rows in batches:
            x = _matrix(rows["x"], width)
            most = max(abs(int(x.max(initial=0)) - int(centre.min())), abs(int(x.min(initial=0)) - int(centre.max()))) + 1
            away = _exact(x, width * (n * most) ** 2)
            away = (away - centre) * n - left
            squared = [int(s) if s <= _LONG else None for s in (away * away).sum(1)]
            whitened = pd.Series(project(x).ravel(), dtype="Float64")
            yield pd.DataFrame({
                "vec_id": np.repeat(rows["vec_id"].to_numpy(object), k), "component": np.tile(np.arange(1, k + 1), len(rows)), "n": n,
                "deviation": np.repeat(pd.Series(squared, dtype="Int64"), k).array, "whitened": whitened, "explained": np.tile(share, len(rows))})

    # Ids pass pandas as text, which keeps large ones exact beside missing ones.
    named = vectors.select(F.col("vec_id").cast("string").alias("vec_id"), "x").mapInPandas(placed, result)
    return named.withColumn("vec_id", F.col("vec_id").cast("bigint")).withColumn("identity_error", F.lit(error).cast("double"))
