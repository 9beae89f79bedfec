"""Accuracy and error analysis over a long predictions table.

The predictions table ("scored") has one row per model and sale: ``model,
transaction_id, split, year, property_type, postcode_area, label,
prediction``. Every report groups by ``model`` so one pass serves all models.
Means, counts and deviations are partial aggregates; grouping keys are
models and segments, so the shuffled data is one small row per group and
task, whatever the skew of the sales behind it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import presets
from pricewise.functions import errors as E
from pricewise.functions.hashing import keep_fraction, keyed_bucket
from pricewise.functions.student_t import two_sided_p_value
from pricewise.operators.groups import bounded_broadcast
from pricewise.operators.quantiles import exact_quantiles

SCORED_COLUMNS = ("model", "transaction_id", "split", "year", "property_type", "postcode_area", "label", "prediction")


def add_prediction_errors(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Residual, absolute and percentage error, error category and price band per row."""
    lab, pred = F.col(label), F.col(prediction)
    res = E.residual(lab, pred)
    return scored.withColumn("residual", res).withColumns({
        "absolute_error": F.abs(F.col("residual")),
    }).withColumns({
        "percentage_error": E.percentage_error(F.col("absolute_error"), lab),
        "error_category": E.error_category(F.col("absolute_error")),
        "price_range": E.price_range(lab),
    })


def test_rows(scored: DataFrame, split: str = "test") -> DataFrame:
    return scored.filter(F.col("split") == F.lit(split))


def _metric_aggs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    e = F.col(label).cast("double") - F.col(prediction).cast("double")
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        # Rounding can leave a constant label a tiny variance, so its range decides.
        F.when(F.max(label) > F.min(label), F.var_pop(F.col(label).cast("double"))).alias("__var"),
    ]


def _finish_metrics(df: DataFrame) -> DataFrame:
    """rmse and r2 from the aggregated columns; r2 is null for a constant label."""
    return df.withColumns({
        "rmse": F.sqrt("mse"),
        "r2": F.lit(1.0) - F.col("mse") / F.col("__var"),
    })


def regression_metrics(scored: DataFrame, by=("model", "split")) -> DataFrame:
    """n, MSE, RMSE, MAE and R squared per group, as ``RegressionEvaluator`` defines them."""
    out = _finish_metrics(scored.groupBy(*by).agg(*_metric_aggs()))
    return out.select(*by, "n", "mse", "rmse", "mae", "r2")


def latest_fits(fits: DataFrame) -> DataFrame:
    """The latest fit of each model name (greatest ``fitted_at``)."""
    best = fits.groupBy("model").agg(F.max_by("training_seconds", "fitted_at").alias("training_seconds"),
                                     F.max("fitted_at").alias("fitted_at"))
    return best


def compare_models(scored: DataFrame, fits: DataFrame | None = None, split: str = "test") -> DataFrame:
    """One row per model: RMSE, R2, MAE, MSE, MAPE and the training time of its latest fit."""
    rows = add_prediction_errors(test_rows(scored, split))
    m = _finish_metrics(rows.groupBy("model").agg(*_metric_aggs(), F.avg("percentage_error").alias("MAPE")))
    if fits is not None:
        # One row per model name: broadcast once its size is checked.
        side, _ = bounded_broadcast(latest_fits(fits).select("model", "training_seconds"))
        m = m.join(side, "model", "left")
    else:
        m = m.withColumn("training_seconds", F.lit(None).cast("double"))
    return m.select(
        F.col("model").alias("Model"), F.col("rmse").alias("RMSE"), F.col("r2").alias("R2"),
        F.col("mae").alias("MAE"), F.col("mse").alias("MSE"), "MAPE",
        F.col("training_seconds").cast("double").alias("Training_Time"),
    )


def out_of_time_metrics(scored: DataFrame, model: str = "Tuned RF", split: str = "future") -> DataFrame:
    """Accuracy of one model on one split; a row with n = 0 when it has no rows."""
    rows = scored.filter((F.col("model") == F.lit(model)) & (F.col("split") == F.lit(split)))
    m = _finish_metrics(rows.agg(*_metric_aggs()))
    return m.select(F.lit(model).alias("model"), "n", "rmse", "r2", "mae")


def error_stats(errors: DataFrame) -> DataFrame:
    """Mean and sample deviation of the absolute error, and mean percentage error, per model."""
    return errors.groupBy("model").agg(
        F.avg("absolute_error").alias("mean_abs_error"),
        F.stddev_samp("absolute_error").alias("std_abs_error"),
        F.avg("percentage_error").alias("mean_pct_error"),
    )


def error_distribution(errors: DataFrame) -> DataFrame:
    """Rows per model and error category, largest first."""
    return errors.groupBy("model", "error_category").agg(F.count(F.lit(1)).alias("count")).orderBy(
        "model", F.desc("count"), "error_category"
    )


def error_by_type(errors: DataFrame) -> DataFrame:
    """Per model and property type: count, mean absolute and percentage error, mean prices."""
    return errors.groupBy("model", "property_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("absolute_error").alias("avg_error"),
        F.avg("percentage_error").alias("avg_pct_error"),
        F.avg(F.col("label").cast("double")).alias("avg_actual_price"),
        F.avg("prediction").alias("avg_predicted_price"),
    ).orderBy("model", F.asc_nulls_last("property_type"))


def worst_regions(errors: DataFrame, more_than: int = 100, k: int = 20) -> DataFrame:
    """The ``k`` postcode areas with the largest mean error per model, among areas with more than ``more_than`` rows."""
    g = errors.groupBy("model", "postcode_area").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("absolute_error").alias("avg_error"),
        F.avg("percentage_error").alias("avg_pct_error"),
    ).filter(F.col("count") > F.lit(more_than))
    # Ranks the per-area aggregates only: one small partition per model.
    w = Window.partitionBy("model").orderBy(F.desc("avg_error"), F.asc_nulls_last("postcode_area"))
    ranked = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(k))
    return ranked.select("model", F.col("rank").cast("int"), "postcode_area", "count", "avg_error", "avg_pct_error")


def error_by_price_range(errors: DataFrame) -> DataFrame:
    """Per model and price band: count, mean percentage and absolute error, sorted by band."""
    g = errors.groupBy("model", "price_range").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("percentage_error").alias("avg_pct_error"),
        F.avg("absolute_error").alias("avg_abs_error"),
    ).withColumn("band_order", E.band_order(F.col("price_range")))
    return g.select("model", "price_range", "band_order", "count", "avg_pct_error", "avg_abs_error").orderBy(
        "model", F.asc_nulls_last("band_order")
    )


def residual_stats(errors: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and exact median of residuals per model, over every row."""
    base = errors.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("std_residual"),
    )
    med = exact_quantiles(errors, "residual", ["model"], [0.5], ["median_residual"])
    return base.join(med, "model", "left").select("model", "n", "mean_residual", "std_residual", "median_residual")


_PAIRED_SCHEMA = T.StructType([
    T.StructField("model_a", T.StringType()), T.StructField("model_b", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("mean_diff", T.DoubleType()),
    T.StructField("t_stat", T.DoubleType()), T.StructField("df", T.LongType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("significant", T.BooleanType()),
])


def paired_differences(errors: DataFrame, model_a: str, model_b: str, key: str = "transaction_id") -> DataFrame:
    """n, mean and sample deviation of err_a - err_b over keys scored by both models.

    Pairs are formed by one aggregation keyed by ``key`` (repeated rows of a
    model and key collapse to one), not by a join, so a repeated key never
    multiplies rows and a hot key is combined map-side.
    """
    a = F.max(F.when(F.col("model") == F.lit(model_a), F.col("absolute_error")))
    b = F.max(F.when(F.col("model") == F.lit(model_b), F.col("absolute_error")))
    pairs = (
        errors.filter(F.col("model").isin(model_a, model_b))
        .groupBy(key)
        .agg(a.alias("__a"), b.alias("__b"),
             F.max(F.col("model") == F.lit(model_a)).alias("__has_a"),
             F.max(F.col("model") == F.lit(model_b)).alias("__has_b"))
        .filter(F.col("__has_a") & F.col("__has_b"))
    )
    d = F.col("__a") - F.col("__b")
    return pairs.agg(F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean_diff"), F.stddev_samp(d).alias("s"))


def paired_error_test(errors: DataFrame, model_a: str = "Random Forest", model_b: str = "Tuned RF",
                      key: str = "transaction_id", alpha: float = 0.05) -> DataFrame:
    """Two-sided paired t-test on the absolute errors of two models over their shared keys.

    The differences are reduced by Spark to one row; the p-value is then
    evaluated once from that row. t and p are null when n < 2 or the
    differences have no spread.
    """
    row = paired_differences(errors, model_a, model_b, key).first()
    n, mean_diff, s = int(row["n"]), row["mean_diff"], row["s"]
    t = p = None
    if n >= 2 and s is not None and s > 0:
        t = mean_diff / (s / math.sqrt(n))
        p = two_sided_p_value(t, float(n - 1))
    significant = p is not None and p < alpha
    spark = errors.sparkSession
    return spark.createDataFrame([(model_a, model_b, n, mean_diff, t, n - 1, p, significant)], _PAIRED_SCHEMA)


def model_rank(model: Column, order=presets.MODEL_ORDER) -> Column:
    """Position of a model name in ``order``; other names come after, by name."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, name in enumerate(order):
        expr = expr.when(model == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def _pick_best(summary: DataFrame, metric: str = "r2", descending: bool = True) -> DataFrame:
    m = F.col(metric)
    return summary.filter(m.isNotNull()).orderBy(
        F.desc(metric) if descending else F.asc(metric), model_rank(F.col("model")), F.col("model")
    ).limit(1)


def best_model(scored: DataFrame, split: str = "test") -> DataFrame:
    """The model with the highest R squared on ``split``, with its RMSE."""
    m = regression_metrics(test_rows(scored, split), by=("model",))
    return _pick_best(m).select("model", "r2", "rmse")


def evaluation_summary(scored: DataFrame, split: str = "test") -> DataFrame:
    """One row, every field taken from the best-R² model on ``split``."""
    rows = add_prediction_errors(test_rows(scored, split))
    m = _finish_metrics(rows.groupBy("model").agg(
        *_metric_aggs(),
        F.avg("percentage_error").alias("__mape"),
    ))
    best = _pick_best(m)
    return best.select(
        F.col("n").alias("Total_Test_Records"),
        F.col("model").alias("Best_Model"),
        F.col("r2").alias("Best_R2"),
        F.col("rmse").alias("Best_RMSE"),
        F.col("mae").alias("Mean_Absolute_Error"),
        F.col("__mape").alias("Mean_Percentage_Error"),
        F.current_timestamp().alias("Evaluation_Date"),
    )


def prediction_extract(errors: DataFrame, model: str = "Tuned RF", fraction: float = 0.01,
                       salt: str = presets.EXTRACT_SALT) -> DataFrame:
    """A keyed, reproducible sample of one model's predictions with their errors."""
    rows = errors.filter(F.col("model") == F.lit(model))
    kept = rows.filter(keep_fraction(keyed_bucket("transaction_id", salt), fraction))
    return kept.select("transaction_id", "label", "prediction", "absolute_error", "percentage_error",
                       "property_type", "postcode_area", "year")


def predictions_head(scored: DataFrame, model: str = "Tuned RF", split: str = "test", n: int = 10_000) -> DataFrame:
    """The first ``n`` predictions of one model by transaction id: a distributed top-k."""
    rows = scored.filter((F.col("model") == F.lit(model)) & (F.col("split") == F.lit(split)))
    return rows.select("transaction_id", "label", "prediction", "property_type", "postcode_area", "year").orderBy(
        "transaction_id", "label", "prediction"
    ).limit(n)


def regional_predictions(errors: DataFrame) -> DataFrame:
    """Mean prediction, label and absolute error by model, area, type and year."""
    return errors.groupBy("model", "postcode_area", "property_type", "year").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("prediction").alias("avg_prediction"),
        F.avg(F.col("label").cast("double")).alias("avg_label"),
        F.avg("absolute_error").alias("avg_abs_error"),
    )


def error_box_stats(errors: DataFrame, by: str = "property_type") -> DataFrame:
    """RMSE, count and exact five-number summary of absolute error per model and ``by``."""
    base = errors.groupBy("model", by).agg(
        F.count(F.lit(1)).alias("count"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        F.min("absolute_error").alias("min_abs_error"),
        F.max("absolute_error").alias("max_abs_error"),
    )
    q = exact_quantiles(errors, "absolute_error", ["model", by], [0.25, 0.5, 0.75],
                        ["q1_abs_error", "median_abs_error", "q3_abs_error"])
    cond = base["model"].eqNullSafe(q["model"]) & base[by].eqNullSafe(q[by])
    joined = base.join(q, cond, "left")
    return joined.select(base["model"], base[by], "count", "rmse", "min_abs_error", "q1_abs_error",
                         "median_abs_error", "q3_abs_error", "max_abs_error")


def slice_predictions(errors: DataFrame, years=None, property_types=None, price_ranges=None, areas=None) -> DataFrame:
    """Rows whose year, type, band and area are each in the given set; None keeps all."""
    cond = F.lit(True)
    for col, values in (("year", years), ("property_type", property_types), ("price_range", price_ranges),
                        ("postcode_area", areas)):
        if values is not None:
            cond = cond & F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return errors.filter(cond)


def residual_bins(errors: DataFrame, width: float = 50_000) -> DataFrame:
    """Count, mean label, prediction and residual, and residual spread per prediction bin."""
    b = F.floor(F.col("prediction") / F.lit(float(width))).cast("bigint")
    return errors.withColumn("bin", b).groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("label").cast("double")).alias("avg_label"),
        F.avg("prediction").alias("avg_prediction"),
        F.avg("residual").alias("avg_residual"),
        F.stddev_samp("residual").alias("std_residual"),
    ).select("model", "bin", (F.col("bin") * F.lit(float(width))).alias("bin_start"), "count", "avg_label",
             "avg_prediction", "avg_residual", "std_residual")


def price_intervals(scored: DataFrame, coverage: float = 0.9) -> DataFrame:
    """A range around every future prediction that should hold the actual price as often as ``coverage`` says.

    Within each model, property type and band of predicted price the margin is the absolute error that so many test rows stay
    within. One row more is counted, so that the share also holds for a new sale; groups too small for that have no margin.
    """
    keys = ["model", "property_type", "band"]
    once = scored.dropDuplicates(["model", "transaction_id"])
    banded = add_prediction_errors(once).withColumn("band", E.price_range(F.col("prediction")))
    tested = test_rows(banded)
    enough = tested.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.round(coverage * (F.col("n") + 1), 6) <= F.col("n"))
    margins = exact_quantiles(tested, "absolute_error", keys, [coverage], ["margin"], interpolate=False, more=1)
    same = lambda a, b: [a[k].eqNullSafe(b[k]) for k in keys]
    margins = margins.join(enough, same(margins, enough), "left_semi").select(*[F.col(k).alias(f"_{k}") for k in keys], "margin")
    ranged = test_rows(banded, "future").join(margins, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
    return ranged.select("model", "transaction_id", "property_type", "band", "label", "prediction", "margin",
                         (F.col("prediction") - F.col("margin")).alias("low"), (F.col("prediction") + F.col("margin")).alias("high"),
                         (F.col("absolute_error") <= F.col("margin")).alias("inside"))
