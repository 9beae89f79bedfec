"""Every job with a reference SQL statement returns exactly its rows."""

from __future__ import annotations

import pytest

from pricewise.plans import scoring, transfers
from pricewise.plans.common import reference_sql

JOB_MODULES = (transfers, scoring)


def test_price_quartiles_are_observed_prices_within_rank_tolerance(spark, sf001):
    import math

    r = transfers.price_summary(spark, sf001).first()
    prices = sorted(x.price for x in transfers.clean_transfers(spark, sf001).select("price").collect()
                    if x.price is not None)
    n = len(prices)
    assert r["count"] == n and r["min"] == prices[0] and r["max"] == prices[-1]
    tol = math.ceil(0.01 * n)
    for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, p in enumerate(prices) if p == value]
        assert ranks and min(abs(k - target) for k in ranks) <= tol
    from pricewise.operators.profile import price_summary

    exact = price_summary(transfers.clean_transfers(spark, sf001), exact=True).first()
    assert (exact.p25, exact.p50, exact.p75) == tuple(prices[math.ceil(q * n) - 1] for q in (0.25, 0.5, 0.75))


def test_evaluation_reports_write_the_rows_of_each_report(spark, sf001, scratch_dir):
    from pricewise.plans.common import load

    summary = scoring.write_evaluation_reports(load(spark, sf001, "scored_transfers"),
                                               load(spark, sf001, "model_fits"), scratch_dir).first()
    for name in ("compare_models", "error_stats", "error_distribution", "error_by_type", "worst_regions",
                 "error_by_price_range", "residual_stats", "paired_error_test", "prediction_extract"):
        written = spark.read.option("header", "true").csv(f"{scratch_dir}/{name}.csv").count()
        assert written == getattr(scoring, name)(spark, sf001).count(), name
    best = scoring.best_model(spark, sf001).first()
    assert summary.Best_Model == best.model
    by_type = scoring.error_by_type(spark, sf001).filter(f"model = '{best.model}'").agg({"count": "sum"}).first()[0]
    assert by_type == summary.Total_Test_Records


def test_written_band_report_keeps_band_order(spark, sf001, scratch_dir):
    import csv as csv_module
    import glob

    from pricewise.plans.common import load

    scoring.write_evaluation_reports(load(spark, sf001, "scored_transfers"), load(spark, sf001, "model_fits"),
                                     scratch_dir)
    files = glob.glob(f"{scratch_dir}/error_by_price_range.csv/part-*.csv")
    assert len(files) == 1
    rows = list(csv_module.DictReader(open(files[0])))
    keys = [(r["model"], int(r["band_order"]) if r["band_order"] else 99) for r in rows]
    assert keys == sorted(keys)
