"""Feature layouts and model fits: brute-force checks and invariants."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.operators import encoding as ENC
from pricewise.operators import training as TR
from pricewise.plans import modelling as M
from pricewise.plans import transfers as TRF
from pricewise.plans.common import clean
from pricewise.session import built_once
from pricewise.sources.models import load_model, save_model


def test_index_table_matches_fitted_indexers(spark, sf001):
    table = TRF.category_indexes(spark, sf001)
    fs = ENC.features_full(clean(spark, sf001))
    try:
        indexer = fs.model.stages[0]
        for col, labels in zip(presets.FULL_CATEGORIES, indexer.labelsArray):
            rows = table.filter((F.col("column_name") == col) & F.col("value").isNotNull()).orderBy("index").collect()
            assert [r.value for r in rows] == list(labels)
    finally:
        fs.release()


def _parse(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            d = dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        if d.strftime(fmt) == text:
            return d.date()
    return None


def test_basic_features_match_pandas(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/transfers.parquet").toPandas()
    raw["d"] = raw["date_of_transfer"].map(_parse)
    fit = raw[raw["d"].notna()].copy()
    d = pd.to_datetime(fit["d"])
    cols = {
        "year": d.dt.year, "month": d.dt.month, "quarter": d.dt.quarter,
        "day_of_week": (d.dt.dayofweek + 1) % 7 + 1,
        "days_since_2019": (d - pd.Timestamp("2019-01-01")).dt.days,
    }
    mat = [np.asarray(v, dtype=float) for v in cols.values()]
    for c in presets.BASIC_CATEGORIES:
        counts = fit[c].dropna().value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v.encode("utf-8")))
        for v in order:
            mat.append((fit[c] == v).to_numpy(dtype=float))
    x = np.column_stack(mat)
    std = x.std(axis=0, ddof=1)
    scaled = np.where(std > 0, x / np.where(std > 0, std, 1), 0.0)
    keep = (fit["price"].notna() & (fit["price"] > 0) & (fit["price"] < 10_000_000)).to_numpy()
    expected = sorted(zip(fit["transaction_id"][keep], [tuple(np.round(r, 6)) for r in scaled[keep]]))
    fs = ENC.features_basic(spark.read.parquet(f"{sf0001}/transfers.parquet"))
    try:
        got = sorted((r.transaction_id, tuple(np.round(r.f, 6))) for r in
                     fs.table.select("transaction_id", vector_to_array("features").alias("f")).collect())
    finally:
        fs.release()
    assert len(got) == len(expected)
    for (gi, gv), (ei, ev) in zip(got, expected):
        assert gi == ei and np.allclose(gv, ev, rtol=1e-6, atol=1e-6)


def test_full_layout_blocks_and_width(spark, sf001):
    t = M.build_features_full(spark, sf001)
    slots = M.feature_slots(spark, sf001).orderBy("slot").collect()
    first = t.first()
    assert len(first.features) == len(slots)
    assert [s.feature for s in slots[:17]] == list(presets.FULL_NUMERIC)
    # Every category block holds at most one non-zero slot.
    blocks = {}
    for s in slots[17:]:
        blocks.setdefault(s.source_column, []).append(s.slot)
    for r in t.limit(200).collect():
        for idx in blocks.values():
            assert sum(1 for i in idx if r.features[i] != 0) <= 1
    valid = clean(spark, sf001).filter("price > 0 and price < 10000000 and date_of_transfer is not null").count()
    assert t.count() == valid


def test_safe_features_ignore_test_labels(spark, sf0001):
    base = clean(spark, sf0001)
    shifted = base.withColumn("price", F.when(F.col("year") >= 2023, F.col("price") + 1).otherwise(F.col("price")))
    a = ENC.features_safe(base)
    b = ENC.features_safe(shifted)
    try:
        fa = {r.transaction_id: tuple(r.f) for r in a.table.select("transaction_id", vector_to_array("features").alias("f")).collect()}
        fb = {r.transaction_id: tuple(r.f) for r in b.table.select("transaction_id", vector_to_array("features").alias("f")).collect()}
    finally:
        a.release()
        b.release()
    # Sums merge in whatever order the tasks finish, so compare to rounding error.
    assert fa.keys() == fb.keys()
    for k in fa:
        assert np.allclose(fa[k], fb[k], rtol=1e-12, atol=1e-12), k


def test_own_price_leaves_a_training_rows_statistics_unchanged(spark, sf0001):
    base = clean(spark, sf0001)
    rows, _ = ENC.leak_free_columns(base)
    seen = {r.transaction_id: r for r in rows.filter("split = 'train'").collect()}
    once = {k for k, n in Counter(r.transaction_id for r in base.select("transaction_id").collect()).items() if n == 1}
    one = min(k for k in seen if k in once)
    changed = base.withColumn("price", F.when(F.col("transaction_id") == one, F.col("price") + 1000)
                              .otherwise(F.col("price")))
    again = ENC.leak_free_columns(changed)[0].filter(F.col("transaction_id") == one).first()
    assert again.price == seen[one].price + 1000
    for slot in presets.GROUP_SLOTS:
        assert math.isclose(again[slot], seen[one][slot], rel_tol=1e-9, abs_tol=1e-6), slot


def test_new_sales_are_priced_alike_alone_and_together(spark, sf0001):
    folder = M.save_price_model(spark, sf0001)
    sales = M.new_sales(spark.read.parquet(f"{sf0001}/transfer_updates.parquet"))
    together = {r.line_no: r.prediction for r in M.score_sales(spark, folder, sales).collect()}
    assert len(together) == sales.count() > 0
    month = sales.agg(F.max("published_at")).first()[0]
    # Prices, places and categories that the fit has not seen still get a prediction.
    alone = sales.filter(F.col("published_at") == F.lit(month))
    priced = M.score_sales(spark, folder, alone.withColumn("price", F.lit(None).cast("int"))).collect()
    assert priced and all(r.prediction == together[r.line_no] for r in priced)
    odd = alone.withColumns({c: F.lit(v) for c, v in (("postcode", None), ("district", "?"), ("property_type", "?"))})
    assert M.score_sales(spark, folder, odd).filter("prediction > 0").count() == len(priced)


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    feats = M.feature_table(spark, sf001)
    train = M.training_rows(feats).cache()
    test = M.test_rows(feats).cache()
    stats = train.agg(F.avg("label").alias("m"), F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    baseline = math.sqrt(test.agg(F.avg((F.col("label") - F.lit(stats.m)) ** 2)).first()[0])
    return feats, train, test, stats, baseline


@pytest.mark.parametrize("name", ["Linear Regression", "Decision Tree", "Random Forest", "GBT"])
def test_models_beat_the_mean_and_reload(spark, sf001, fitted, name, scratch_dir):
    feats, train, test, stats, baseline = fitted
    model = M.ensure_model(spark, sf001, name)
    pred = TR.predict(model, test)
    rmse = math.sqrt(pred.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0])
    assert rmse < baseline
    if name in ("Decision Tree", "Random Forest"):
        lo, hi = pred.agg(F.min("prediction"), F.max("prediction")).first()
        assert stats.lo - 1e-6 <= lo and hi <= stats.hi + 1e-6
    path = os.path.join(scratch_dir, "m")
    save_model(model, path)
    again = load_model(path, M.MODEL_KINDS[name])
    a = {r.transaction_id: r.prediction for r in pred.collect()}
    b = {r.transaction_id: r.prediction for r in TR.predict(again, test).collect()}
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-9) for k in a)


def test_importances_sum_to_one(spark, sf001):
    imp = M.feature_importance(spark, sf001)
    for r in imp.groupBy("model").agg(F.sum("importance").alias("s"), F.count("*").alias("n")).collect():
        assert math.isclose(r.s, 1.0, rel_tol=1e-9)
    assert imp.filter(F.col("importance") < 0).count() == 0


def test_tuning_report_flags_least_rmse(spark, sf001):
    rep = M.tune_forest(spark, sf001).collect()
    assert len(rep) == 18 and sum(r.is_best for r in rep) == 1
    best = [r for r in rep if r.is_best][0]
    assert best.avg_rmse == min(r.avg_rmse for r in rep)


def test_a_search_fits_one_forest_for_each_fold_and_leaf_size(spark, sf001, monkeypatch):
    fits = []
    fit = RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, rows, params=None: fits.append(params) or fit(self, rows, params))
    grid = dict(numTrees=(2, 3), maxDepth=(2, 3, 4), minInstancesPerNode=(20, 40))
    found = TR.tune_forest(M.tuning_sample(M.feature_table(spark, sf001)), grid)
    assert len(found.report) == 12 and len(fits) == 3 * 2 + 1
    t, d, l, _, _ = next(r for r in found.report if r[4])
    assert found.best_model.getNumTrees == t and found.best_model.getMaxDepth() == d
    assert found.best_model.getMinInstancesPerNode() == l


def test_fits_of_a_search_have_few_partitions_and_the_last_one_many(spark, sf001, monkeypatch):
    parts, fit = [], RandomForestRegressor.fit

    def counted(self, rows, *args):
        parts.append(rows.rdd.getNumPartitions())
        return fit(self, rows, *args)

    monkeypatch.setattr(RandomForestRegressor, "fit", counted)
    TR.tune_forest(M.tuning_sample(M.feature_table(spark, sf001)), dict(numTrees=(2,), maxDepth=(3,), minInstancesPerNode=(5,)))
    assert parts == [2, 2, 2, 12]


def test_training_curve_sizes_rise(spark, sf001):
    feats = M.feature_table(spark, sf001)
    rows = TR.training_size_curve(M.training_rows(feats), M.validation_rows(feats), fractions=(0.2, 0.5, 1.0),
                                  estimator_name="Decision Tree")
    sizes = [r[1] for r in rows]
    assert sizes == sorted(sizes) and sizes[-1] == M.training_rows(feats).count()


def test_refitted_forest_has_the_winning_settings_and_more_rows(spark, sf001):
    best = M.tune_forest(spark, sf001).filter("is_best").first()
    rows = {r.fitted_on: r for r in M.refit_tuned_forest(spark, sf001).collect()}
    assert rows.keys() == {"sample", "all"}
    for r in rows.values():
        assert (r.num_trees, r.max_depth, r.min_instances_per_node) == tuple(best)[:3]
        assert r.mae <= r.rmse
    assert rows["all"].train_rows > rows["sample"].train_rows


def test_a_build_that_fails_half_way_blocks_no_later_one(spark, scratch_dir):
    path = f"{scratch_dir}/once"

    def build(folder, fail=False):
        spark.range(3).write.parquet(f"{folder}/table")
        if fail:
            raise OSError("made up for the test")

    with pytest.raises(OSError):
        built_once(spark, path, lambda folder: build(folder, fail=True))
    folder = built_once(spark, path, build)
    assert spark.read.parquet(f"{folder}/table").count() == 3
    assert built_once(spark, path, build) == folder


def test_training_rows_lie_by_label_in_a_number_of_partitions_that_cores_divide(spark, monkeypatch):
    monkeypatch.setattr(TR, "PARTITION_ROWS", 10)
    rows = spark.range(130).select(F.col("id").cast("string").alias("transaction_id"), (F.col("id") * 37 % 50).alias("label"))
    parts = TR.settled(rows).rdd.map(lambda r: r.label).glom().collect()
    assert len(parts) == 24
    assert all(p == sorted(p) for p in parts) and sum(map(len, parts)) == 130


def test_training_curve_takes_the_saved_forest_for_all_rows(spark, sf001):
    saved = M.saved_fit(spark, sf001, "Random Forest")
    curve = {r.sample_fraction: r for r in M.training_size_curve(spark, sf001).collect()}
    assert set(curve) == set(presets.CURVE_FRACTIONS)
    assert (curve[1.0].sample_size, curve[1.0].training_time) == (saved.train_rows, saved.seconds)
    assert saved.train_rows == M.training_rows(M.feature_table(spark, sf001)).count()
    again = TR.rmse(saved.model, M.validation_rows(M.feature_table(spark, sf001)))
    assert math.isclose(curve[1.0].validation_rmse, again, rel_tol=1e-9)
