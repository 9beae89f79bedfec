"""Operator behaviour on small inputs built here, odd rows included.

Every sale, score and error in this module is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import presets
from pricewise.functions import errors as E
from pricewise.functions.dates import calendar_columns, parse_sale_date
from pricewise.operators import clean as C
from pricewise.operators import evaluation as EV
from pricewise.operators import groups as G
from pricewise.operators import splits as S


def raw_rows(spark, rows):
    """Made-up sales in the raw 16-column layout from (id, price, date, postcode, type) tuples."""
    full = [(i, p, d, pc, t, "N", "F", "1", None, "ROAD", None, "TOWN", "DIST", "COUNTY", "A", "A")
            for i, p, d, pc, t in rows]
    return spark.createDataFrame(full, presets.RAW_SCHEMA)


def test_price_filter_is_strict_and_drops_nulls(spark):
    df = spark.createDataFrame([(p,) for p in (None, -1, 0, 1, 9_999_999, 10_000_000, 100000, 15000000)],
                               "price int")
    kept = sorted(r.price for r in C.filter_valid_prices(df).collect())
    assert kept == [1, 100000, 9_999_999]


def test_dates_parse_both_layouts_and_reject_junk(spark):
    texts = ["2023-01-15 00:00", "2023-01-15", "2023-02-30 00:00", "junk", " 2023-01-15", "2021-01-01 24:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_sale_date(F.col("s")).alias("d"))
    got = [r.d for r in df.collect()]
    assert got == [dt.date(2023, 1, 15), dt.date(2023, 1, 15), None, None, None, None, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 15),), (None,), (dt.date(2018, 12, 31),)], "d date")
    cal = calendar_columns("d")
    rows = df.select(*[cal[c].alias(c) for c in cal]).collect()
    assert (rows[0].year, rows[0].month, rows[0].quarter, rows[0].day_of_week) == (2023, 1, 1, 1)
    assert rows[0].days_since_2019 == 1475 and rows[0].is_weekend == 1
    assert rows[1].year is None and rows[1].days_since_2019 is None and rows[1].is_weekend == 0
    assert rows[2].days_since_2019 == -1


def test_trim_removes_spaces_only(spark):
    df = spark.createDataFrame([(" D\t",), ("  ",)], "v string").select(C.trim_spaces("v").alias("t"))
    assert [r.t for r in df.collect()] == ["D\t", ""]


def test_postcode_prefixes_by_position(spark):
    raw = raw_rows(spark, [("a", 1, "2023-01-01", "SW1A 1AA", "D"), ("b", 1, "2023-01-01", "E1 6AN", "D"),
                           ("c", 1, "2023-01-01", None, "D")])
    from pricewise.functions.location import prefix

    got = {r.transaction_id: (r.a, r.d) for r in C.clean_transfers(raw).select(
        "transaction_id", prefix("postcode", 2).alias("a"), prefix("postcode", 4).alias("d")).collect()}
    assert got == {"a": ("SW", "SW1A"), "b": ("E1", "E1 6"), "c": (None, None)}


def test_type_means(spark):
    prices = {"D": [410_500, 95_000, None], "S": [133_333], None: [70_000, 90_000]}
    raw = raw_rows(spark, [(f"{t}{i}", p, "2021-07-09", "QX4", t) for t, ps in prices.items() for i, p in enumerate(ps)])
    got = {r.property_type: (r.avg_price, r["count"]) for r in G.type_stats(C.clean_transfers(raw)).collect()}
    assert got == {"D": (252_750.0, 3), "S": (133_333.0, 1), None: (80_000.0, 2)}


def test_group_features_null_key_and_lone_area(spark):
    raw = raw_rows(spark, [("n1", 100, "2023-01-01", None, "D"), ("n2", 300, "2023-01-01", None, "D"),
                           ("x", 500, "2023-01-01", "ZZ9 9ZZ", "D"), ("y", 200, "2023-01-01", "AB1 1AA", "D"),
                           ("z", 400, "2023-01-01", "AB2 2AA", "D")])
    out = {r.transaction_id: r for r in G.add_group_features(C.clean_transfers(raw)).collect()}
    for k in ("n1", "n2"):
        assert out[k].area_avg_price == 0 and out[k].area_transaction_count == 0
        assert out[k].area_price_stddev == 0 and out[k].price_vs_area_avg == 0
    assert out["x"].area_price_stddev == 0 and out["x"].area_avg_price == 500
    assert out["y"].area_avg_price == 300 and math.isclose(out["y"].price_vs_area_avg, -1 / 3)
    assert out["y"].district_transaction_count == 5


def test_ratio_with_zero_mean_is_null_not_error(spark):
    df = spark.createDataFrame([(0, 0.0), (5, None)], "v int, m double")
    assert [r.r for r in df.select(E.relative_to(F.col("v"), F.col("m")).alias("r")).collect()] == [None, None]


def test_error_categories_and_bands(spark):
    cats = spark.createDataFrame([(x,) for x in (49999.0, 50000.0, 99999.0, 100000.0)], "e double")
    assert [r.c for r in cats.select(E.error_category(F.col("e")).alias("c")).collect()] == [
        "Low", "Medium", "Medium", "High"]
    bands = spark.createDataFrame([(x,) for x in (199999, 200000, 1000000, None)], "l int")
    got = [r.b for r in bands.select(E.price_range(F.col("l")).alias("b")).collect()]
    assert got == ["<200k", "200k-400k", ">1M", None]


def test_time_split_and_keyed_split_are_stable(spark):
    df = spark.range(2000).select(F.concat(F.lit("{"), F.col("id").cast("string"), F.lit("}")).alias("transaction_id"),
                                  (F.lit(2019) + F.col("id") % 7).cast("int").alias("year"))
    a = S.keyed_split(S.time_split(df)).select("transaction_id", "split")
    b = S.keyed_split(S.time_split(df.repartition(13))).select("transaction_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    splits = {r.split for r in S.time_split(df).collect()}
    assert splits == {"history", "test", "future"}


def test_paired_test_known_values(spark):
    # Made-up errors whose differences are 1, 2, 3, 4, 5.
    rows = []
    for i, d in enumerate([3, 1, 5, 2, 4]):
        rows.append(("Random Forest", f"t{i}", 10.0 + d))
        rows.append(("Tuned RF", f"t{i}", 10.0))
    rows.append(("Random Forest", "t0", 13.0))  # a repeated row of one model and key
    df = spark.createDataFrame(rows, "model string, transaction_id string, absolute_error double")
    r = EV.paired_error_test(df).first()
    assert r.n == 5 and r.df == 4
    assert math.isclose(r.t_stat, 4.242641, rel_tol=1e-6)
    assert math.isclose(r.p_value, 0.013236, rel_tol=1e-4) and r.significant


def scored_frame(spark, rows):
    schema = "model string, transaction_id string, split string, year int, property_type string, " \
             "postcode_area string, label int, prediction double"
    return spark.createDataFrame(rows, schema)


def test_constant_label_gives_null_r2(spark):
    s = scored_frame(spark, [("m", "a", "test", 2023, "D", "AA", 100, 90.0), ("m", "b", "test", 2023, "D", "AA", 100, 120.0)])
    r = EV.regression_metrics(s).first()
    assert r.r2 is None and r.n == 2 and math.isclose(r.mse, 250.0)


def test_worst_regions_threshold_is_strict(spark):
    rows = [("m", f"a{i}", "test", 2023, "D", "AA", 100, 50.0) for i in range(100)]
    rows += [("m", f"b{i}", "test", 2023, "D", "BB", 100, 60.0) for i in range(101)]
    out = EV.worst_regions(EV.add_prediction_errors(scored_frame(spark, rows))).collect()
    assert [(r.postcode_area, r["count"], r["rank"]) for r in out] == [("BB", 101, 1)]


def test_summary_fields_come_from_best_r2_model(spark):
    rows = []
    for i in range(10):
        lab = 100 + i * 10
        # Linear Regression: lower squared error; GBT: lower absolute error.
        rows.append(("Linear Regression", f"t{i}", "test", 2023, "D", "AA", lab, lab + (10.0 if i % 2 else -10.0)))
        rows.append(("GBT", f"t{i}", "test", 2023, "D", "AA", lab, lab + (0.0 if i < 9 else 40.0)))
    s = scored_frame(spark, rows)
    best = EV.best_model(s).first()
    summary = EV.evaluation_summary(s).first()
    m = {r.model: r for r in EV.regression_metrics(EV.test_rows(s), by=("model",)).collect()}
    assert summary.Best_Model == best.model == "Linear Regression"
    assert m["GBT"].mae < m["Linear Regression"].mae
    assert math.isclose(summary.Mean_Absolute_Error, m[best.model].mae)
    assert math.isclose(summary.Best_RMSE, m[best.model].rmse)


def test_regression_metrics_match_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    rows = [("m", f"t{i}", "test", 2023, "D", "AA", 1000 + 37 * i, 1000.0 + 35 * i + (i % 5) * 11) for i in range(50)]
    s = scored_frame(spark, rows)
    r = EV.regression_metrics(s).first()
    ev = s.withColumn("label", F.col("label").cast("double"))
    for metric, value in (("rmse", r.rmse), ("mae", r.mae), ("r2", r.r2), ("mse", r.mse)):
        assert math.isclose(RegressionEvaluator(metricName=metric).evaluate(ev), value, rel_tol=1e-9)


def test_category_counts_rank_nulls_last(spark):
    raw = raw_rows(spark, [("1", 1, "2023-01-01", "A", "D"), ("2", 1, "2023-01-01", "A", None),
                           ("3", 1, "2023-01-01", "A", "S"), ("4", 1, "2023-01-01", "A", "D\t")])
    from pricewise.operators.profile import category_counts

    got = [(r.value, r["count"], r["rank"]) for r in category_counts(C.clean_transfers(raw), ["property_type"])
           .orderBy("rank").collect()]
    assert got == [("D", 1, 1), ("D\t", 1, 2), ("S", 1, 3), (None, 1, 4)]


@pytest.mark.parametrize("n", [1, 2])
def test_null_profile_rounds_half_even(spark, n):
    from pricewise.operators.profile import null_profile

    rows = [(None,)] * n + [("x",)] * (8 - n)
    df = spark.createDataFrame(rows, T.StructType([T.StructField("c", T.StringType())]))
    r = null_profile(df).first()
    assert r.null_count == n and r.total_rows == 8 and r.null_pct == round(100 * n / 8, 2)


def test_exact_price_summary_uses_ceiling_ranks(spark):
    from pricewise.operators.profile import price_summary

    prices = [5, 1, 9, 3, 7, 2, None, 8]  # made-up prices; one null is skipped
    df = spark.createDataFrame([(p,) for p in prices], "price int")
    r = price_summary(df, exact=True).first()
    vals = sorted(p for p in prices if p is not None)
    n = len(vals)
    assert (r["count"], r["min"], r["max"]) == (n, 1, 9)
    assert (r.p25, r.p50, r.p75) == tuple(vals[math.ceil(q * n) - 1] for q in (0.25, 0.5, 0.75))


def test_constant_label_has_no_r2(spark):
    rows = spark.range(0, 10_007, 1, 7).select(
        F.lit("m").alias("model"), F.lit("test").alias("split"), F.lit(100).alias("label"), (F.col("id") % 9 + 95.0).alias("prediction"))
    r = EV.regression_metrics(rows).first()
    assert r.n == 10_007 and r.mse > 0 and r.r2 is None


def test_worst_regions_rank_and_ties(spark):
    rows = [("m", area, 100_000, 100_000.0 + error) for area, error in
            [("AA", 10), ("AA", 30), ("BB", 20), ("BB", 20), ("CC", 50), ("CC", 50), ("DD", 900), ("EE", 1), ("EE", 1)]]
    df = spark.createDataFrame(rows, "model string, postcode_area string, label int, prediction double").withColumns(
        {"split": F.lit("test"), "property_type": F.lit("D"), "year": F.lit(2023), "transaction_id": F.lit("x")})
    out = EV.worst_regions(EV.add_prediction_errors(df), more_than=1, k=3).collect()
    assert [r.postcode_area for r in sorted(out, key=lambda r: (-r.avg_error, r.postcode_area))] == ["CC", "AA", "BB"]


def test_trees_do_not_depend_on_partitioning(spark):
    from pyspark.ml.linalg import Vectors

    from pricewise.operators.training import predict, train_tree

    rows = [(f"{{{i}}}", float(i * 37 % 1000), Vectors.dense([i % 101, i * i % 977, i % 7])) for i in range(3000)]
    df = spark.createDataFrame(rows, ["transaction_id", "label", "features"])
    few, many = (train_tree(df.repartition(n)).model for n in (2, 9))
    assert sorted(predict(few, df).collect()) == sorted(predict(many, df).collect())
