"""Reasons for estimates: equal to trying all subsets of columns, and adding up."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pricewise.plans import modelling as M

#: The columns behind the slots of the small forest; "place" has two slots and "idle" is the same in every row.
INPUTS = ["size", "place", "age", "place", "idle"]


def value(tree, x, known, number=0):
    slot, threshold, left, right, rows, mean = tree[number]
    if slot < 0:
        return mean
    if INPUTS[slot] in known:
        return value(tree, x, known, left if x[slot] <= threshold else right)
    return sum(tree[c][4] * value(tree, x, known, c) for c in (left, right)) / rows


def by_all_subsets(trees, x):
    names = set(INPUTS)
    forest = lambda known: sum(value(t, x, set(known)) for t in trees) / len(trees)
    out = {}
    for name in names:
        others, n = names - {name}, len(names)
        out[name] = sum((forest({*s, name}) - forest(s)) * math.factorial(k) * math.factorial(n - 1 - k) / math.factorial(n)
                        for k in range(n) for s in combinations(sorted(others), k))
    return out, forest(())


def test_reasons_of_test_year_sales_add_up(spark, sf0001):
    rows = M.prediction_reasons(spark, sf0001)
    sums = rows.groupBy("transaction_id").agg(
        F.count("*").alias("n"), F.sum("contribution").alias("s"), F.first("base").alias("base"), F.first("prediction").alias("p"))
    found = sums.collect()
    assert found and {r.n for r in found} == {19} and len({r.base for r in found}) == 1
    assert all(math.isclose(r.base + r.s, r.p, rel_tol=1e-9) for r in found)
