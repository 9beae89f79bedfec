"""Homes, price levels, backtests and model refreshes, mostly on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricewise.operators.clean import clean_transfers
from pricewise.operators.homes import property_histories
from pricewise.operators.price_levels import best_runs, price_turning_points
from pricewise.plans import modelling

ADDRESS = "transaction_id string, district string, postcode string, street string, paon string, saon string, price int, date_of_transfer date"


def histories(spark, rows):
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i)
    sales = [(f"t{i:03d}", *r, 100 + i, day(i)) for i, r in enumerate(rows)]
    return {r.transaction_id: r for r in property_histories(spark.createDataFrame(sales, ADDRESS)).collect()}


def test_spellings_of_one_home_meet(spark):
    # Made-up addresses: the first group is one home, every later row another one.
    same = [("KELD", "AB1 2CD", "MARKET ROAD", "12", "FLAT 3"), ("Keld", "ab12cd ", "Market Rd.", "12", "Apt 3"), ("KELD", "AB1 2CD", "MARKTE ROAD", "12", "FLAT 3"),
            ("KELD", "AB1 2CD", "MARKETT ROAD", "FLAT 3, 12", None), ("KELD", "AB1 2CE", "MARKET ROAD", "12", "FLAT 3"), ("KELD", None, "MARKET ROAD", "12", "FLAT 3"),
            ("KELD", "AB1 2CD", None, "12", "FLAT 3")]
    others = [("KELD", "AB1 2CD", "MARKET ROAD", "12A", "FLAT 3"), ("KELD", "AB1 2CD", "MARKET ROAD", "12", "FLAT 4"), ("KELD", "AB1 2CD", "MARKET ROAD", "12", None),
              ("OTLEY", "AB1 2CD", "MARKET ROAD", "12", "FLAT 3"), ("KELD", "XY9 8ZZ", "HARBOUR LANE", "12", "FLAT 3"), ("KELD", "AB1 2CD", "MARKET ROAD", "ROSE COTTAGE", None),
              ("KELD", "AB1 2CD", "MARKET ROAD", "OAK BARN", None), ("KELD", "AB1 2CD", "MARKET ROAD", None, None), ("KELD", "AB1 2CD", "MARKET ROAD", None, None)]
    found = histories(spark, same + others)
    homes = [found[f"t{i:03d}"].home_id for i in range(len(same) + len(others))]
    assert len(set(homes[: len(same)])) == 1 and len(set(homes)) == 1 + len(others)
    assert [(found[f"t{i:03d}"].sale_number, found[f"t{i:03d}"].previous_price) for i in range(3)] == [(1, None), (2, 100), (3, 101)]


def cost(n, mean, spread, starts, per_run):
    total = 0
    for a, b in zip(starts, [*starts[1:], len(n)]):
        level = np.average(mean[a:b], weights=n[a:b])
        total += (spread[a:b] + n[a:b] * (mean[a:b] - level) ** 2).sum() + per_run
    return total


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_trying_all_cuts(seed):
    rng = np.random.default_rng(seed)
    n, mean, spread = rng.integers(1, 9, 9).astype(float), rng.choice([11.0, 11.0, 12.5], 9) + rng.normal(size=9) * (seed % 2) / 5, rng.random(9)
    every = [[0, *cuts] for k in range(9) for cuts in itertools.combinations(range(1, 9), k)]
    best = min(every, key=lambda s: (round(cost(n, mean, spread, s, 0.4), 7), len(s), s))
    assert best_runs(n, mean, spread, 0.4) == best


def test_planted_shift_is_found(spark):
    rng = random.Random(1)
    rows = [(d, dt.date(2019 + m // 12, m % 12 + 1, 3), int(math.exp(12 + rng.gauss(0, 0.1)) * (1.5 if d == "A" and m >= 20 else 1)), 2019 + m // 12)
            for d in ("A", "B", None) for m in range(40) for _ in range(10)]
    found = price_turning_points(spark.createDataFrame(rows, "district string, date_of_transfer date, price int, year int")).collect()
    assert sorted((r.district or "", r.run, r.from_month) for r in found) == [
        ("", 1, dt.date(2019, 1, 1)), ("A", 1, dt.date(2019, 1, 1)), ("A", 2, dt.date(2020, 9, 1)), ("B", 1, dt.date(2019, 1, 1))]
    assert abs(next(r.change for r in found if r.run == 2) - 0.5) < 0.05


def test_score_models_gives_each_models_own_predictions(spark, sf0001):
    scored = modelling.score_models(spark, sf0001).cache()
    rows = modelling.later_rows(modelling.feature_table(spark, sf0001))
    for name, model in modelling.all_models(spark, sf0001).items():
        own = {(r.transaction_id, r.label, r.prediction) for r in model.transform(rows).collect()}
        assert {(r.transaction_id, r.label, r.prediction) for r in scored.filter(F.col("model") == name).collect()} == own


def test_alerts_come_once_and_need_earlier_peers(spark, scratch_dir):
    from pricewise import presets
    from pricewise.streaming.alerts import read_alerts, start_alert_stream

    # Made-up sales of one district: (id, price, day, status), by month of publication.
    def sales(rows, month=None, first_line=0):
        made = [(i, price, day, "AB1 2CD", kind, "N", "F", "1", None, "A ROAD", None, "TOWN", "KELD", "COUNTY", "A", status)
                for i, price, day, kind, status in rows]
        table = spark.createDataFrame(made, presets.RAW_SCHEMA)
        if month is None:
            return table
        lines = spark.createDataFrame([(r[0], first_line + n) for n, r in enumerate(rows)], "transaction_id string, line_no bigint")
        return table.join(lines, "transaction_id").withColumn("published_at", F.to_timestamp(F.lit(f"2024-{month:02d}-28"))).coalesce(1)

    current = sales([(f"old{i}", 100 + i, f"2023-06-{10 + i}", "D", "A") for i in range(4)]
                    + [("year ago", 104, "2023-03-02", "D", "A"), ("too old", 9000, "2023-03-01", "D", "A")])
    march = sales([("dear", 400, "2024-03-01", "D", "A"), ("fair", 300, "2024-03-01", "D", "A"), ("change", 900, "2024-03-01", "D", "C"),
                   ("few peers", 900, "2024-03-02", "D", "A"), ("no type", 900, "2024-03-01", None, "A")], 3)
    april = sales([("cheap", 30, "2024-03-02", "D", "A"), ("same day", 101, "2024-03-01", "D", "A")], 4, 10)
    feed, alerts = f"{scratch_dir}/feed", f"{scratch_dir}/alerts"

    def arrive(month, checkpoint="progress"):
        month.write.mode("append").parquet(feed)
        start_alert_stream(spark, feed, march.schema, f"{scratch_dir}/sales", alerts, f"{scratch_dir}/{checkpoint}", current=current,
                           available_now=True).awaitTermination()
        return sorted((r.transaction_id, r.peers, r.typical_price) for r in read_alerts(spark, alerts).collect())

    assert arrive(march) == [("dear", 5, 102.0)]
    both = [("cheap", 6, 102.5), ("dear", 5, 102.0)]
    assert arrive(april) == both
    assert arrive(april) == both  # delivered twice
    assert arrive(march, "lost progress") == both  # all months again


def test_alerts_equal_comparing_every_pair_without_joining_them(spark):
    from pricewise.operators.alerts import unusual_sales

    # Made-up sales of two districts; every third one of the known sales has no month of publication.
    made = spark.range(1200).select(
        F.col("id").alias("line_no"), F.col("id").cast("string").alias("transaction_id"), F.lit("D").alias("property_type"),
        F.when(F.col("id") % 7 > 0, "KELD").otherwise("MARSH").alias("district"),
        F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") * 37 % 900).cast("int")).alias("date_of_transfer"),
        (F.col("id") * 7919 % 1000 + 1).cast("int").alias("price"),
        F.add_months(F.lit("2024-01-01"), (F.col("id") % 5).cast("int")).cast("timestamp").alias("published_at"))
    known = made.withColumn("published_at", F.when(F.col("line_no") % 3 > 0, F.col("published_at")))
    new = made.filter("line_no % 4 = 0")
    found = unusual_sales(new, known)
    new.createOrReplaceTempView("made_new")
    known.createOrReplaceTempView("made_known")
    expected = spark.sql("""
        SELECT n.line_no, count(*) AS peers, percentile(k.price, 0.5) AS typical
        FROM made_new n JOIN made_known k ON n.property_type = k.property_type AND n.district = k.district
         AND datediff(n.date_of_transfer, k.date_of_transfer) BETWEEN 1 AND 365
         AND (k.published_at IS NULL OR k.published_at < n.published_at)
        GROUP BY n.line_no, n.price HAVING count(*) >= 5 AND (n.price > 3 * typical OR n.price < typical / 3)""")
    rows = sorted((r.line_no, r.peers, r.typical_price) for r in found.collect())
    assert rows and rows == sorted(map(tuple, expected.collect()))
    # Only whether a place has new sales is looked up; no join pairs them with the known ones.
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line and "span" in line]
    assert joins and all("LeftSemi" in line for line in joins)
