"""Fair price levels of places with few sales, and the months in which a district's level shifted."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.location import prefix
from pricewise.operators.clean import filter_valid_prices

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def local_price_levels(sales: DataFrame) -> DataFrame:
    """level, place, sales, own_price and price_level of every postcode area and district.

    A place's mean log price is drawn towards its parent's level: an area's parent is the country, a district's its area.
    The fewer sales a place has, and the less places of its level differ beyond the spread of single sales, the more it is drawn.
    Both spreads come from one pass over the sales; all else works on one row a place.
    """
    code = F.translate("postcode", _LOWER, _UPPER)
    priced = filter_valid_prices(sales).filter("postcode is not null and postcode != ''").select(
        prefix(code, 2).alias("area"), prefix(code, 4).alias("district"), F.ln("price").alias("y"))
    y = F.col("y")
    places = priced.groupingSets([["area", "district"], ["area"], []], "area", "district").agg(
        F.grouping_id().alias("id"), F.count(y).alias("n"), F.avg(y).alias("mean"), (F.var_pop(y) * F.count(y)).alias("spread")).cache()
    country = places.filter("id = 3").select(F.lit("").alias("parent"), F.col("n").alias("pn"), F.col("mean").alias("pm"), F.col("mean").alias("ps"))
    out, parents = None, country
    for level, grouping, parent in (("area", 1, F.lit("")), ("district", 0, F.col("area"))):
        near = places.filter(F.col("id") == grouping).select(parent.alias("parent"), F.col(level).alias("place"), "n", "mean", "spread").join(parents, "parent")
        n, between = F.col("n"), F.col("mean") - F.col("pm")
        within = F.try_divide(F.sum("spread"), F.sum("n") - F.count("*"))
        spreads = near.agg(
            within.alias("v"), F.try_divide(F.sum(n * between * between) - (F.count("*") - F.count_distinct("parent")) * within,
                                            F.sum("n") - F.sum(n * n / F.col("pn"))).alias("b"))
        weight = F.when(F.col("b") > 0, n / (n + F.col("v") / F.col("b"))).otherwise(F.lit(0.0))
        levelled = near.crossJoin(F.broadcast(spreads)).withColumn("w", F.coalesce(weight, F.lit(0.0))).withColumn(
            "s", F.col("w") * F.col("mean") + (1 - F.col("w")) * F.col("ps"))
        rows = levelled.select(F.lit(level).alias("level"), "place", F.col("n").alias("sales"), F.exp("mean").alias("own_price"), F.exp("s").alias("price_level"))
        out = rows if out is None else out.unionByName(rows)
        parents = levelled.select(F.col("place").alias("parent"), F.col("n").alias("pn"), F.col("mean").alias("pm"), F.col("s").alias("ps"))
    return out


def best_runs(n: np.ndarray, mean: np.ndarray, spread: np.ndarray, per_run: float) -> list[int]:
    """Where the runs of successive months start that cost least, a run costing its squared deviations and ``per_run``.

    Months have ``n`` values with a ``mean`` and squared deviations ``spread``. Of equal costs the
    fewest runs win, then the earliest starts. Every month's best way to get there is built on those before it.
    """
    mean = mean - np.average(mean, weights=n)
    sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (n, n * mean, spread + n * mean * mean)]
    equal = 1e-9 * max(float(spread.sum() + (n * mean * mean).sum()), 1e-9)
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, len(n) + 1):
        count, total, square = (x[end] - x[:end] for x in sums)
        costs = np.array([b[0] for b in best]) + np.maximum(square - total * total / count, 0) + per_run
        near = np.flatnonzero(costs <= costs.min() + equal)
        start = min(near, key=lambda i: (best[i][1], [*best[i][2], int(i)]))
        best.append((float(costs[start]), best[start][1] + 1, [*best[start][2], int(start)]))
    return best[-1][2]


def price_turning_points(sales: DataFrame, first_year: int = 2019) -> DataFrame:
    """district, run, from_month, to_month, sales, price_level and change of every stretch of months with a steady price level.

    A district's months are cut where that lowers the squared deviations of log prices by more than a new run costs: twice the
    variance within months times the logarithm of the district's sales. Sales are summed up by month first, so a district
    is as many rows as it has months, whatever it sells.
    """
    months = (filter_valid_prices(sales).filter(F.col("year") >= first_year)
              .groupBy("district", F.trunc("date_of_transfer", "month").alias("month"))
              .agg(F.count("*").alias("n"), F.avg(F.ln("price")).alias("mean"), (F.var_pop(F.ln("price")) * F.count("*")).alias("spread"))).cache()
    within = months.agg(F.try_divide(F.sum("spread"), F.sum("n") - F.count("*"))).first()[0]

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        n, mean = rows["n"].to_numpy(float), rows["mean"].to_numpy()
        starts = [0] if within is None else best_runs(n, mean, rows["spread"].to_numpy(), 2 * within * math.log(n.sum()))
        stops = [*starts[1:], len(rows)]
        levels = np.array([np.average(mean[a:b], weights=n[a:b]) for a, b in zip(starts, stops)])
        return pd.DataFrame({
            "district": rows["district"].iloc[0], "run": range(1, len(starts) + 1), "from_month": rows["month"].iloc[starts].array,
            "to_month": rows["month"].iloc[[b - 1 for b in stops]].array, "sales": [int(n[a:b].sum()) for a, b in zip(starts, stops)], "level": levels})

    found = months.groupBy("district").applyInPandas(cut, "district string, run int, from_month date, to_month date, sales bigint, level double")
    before = F.lag("level").over(Window.partitionBy("district").orderBy("run"))
    return found.select("district", "run", "from_month", "to_month", "sales", F.exp("level").alias("price_level"), (F.exp(F.col("level") - before) - 1).alias("change"))
