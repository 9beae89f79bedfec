"""Feature, training, tuning and scoring jobs over the sales file.

Feature tables and fitted models are written under a folder of the running
application, keyed by the data folder and the state of its sales file: jobs of one session that need the same
features or models read them back instead of rebuilding them. Every model is
saved, and every fit is logged in the layout of ``model_fits``.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.functions.hashing import keep_fraction, keyed_bucket
from pricewise.operators import encoding as ENC
from pricewise.operators import groups as G
from pricewise.operators import evaluation as EV
from pricewise.operators import training as TR
from pricewise.operators.clean import clean_columns, clean_transfers, date_columns, filter_valid_prices
from pricewise.operators.reasons import explain, forest_nodes
from pricewise.operators.records import dedupe_transfers
from pricewise.plans.common import clean, load
from pricewise.session import built_once, folder_state, run_folder, session_folder
from pricewise.sources.models import load_model, save_model
from pricewise.sources.tables import export_report, vector_text, write_features

# Jobs of one session may run in several threads; the build-once sections below
# are serialised so two callers never write the same feature table or model.
_BUILD_LOCK = threading.RLock()

MODEL_KINDS = {"Linear Regression": "linear", "Decision Tree": "tree", "Random Forest": "forest", "GBT": "gbt"}


def _slug(name: str) -> str:
    return name.lower().replace(" ", "_")


def store(spark: SparkSession, data_dir: str) -> str:
    """Where features and models of the present sales of ``data_dir`` are kept; changed sales get a new folder."""
    folder = data_dir.rstrip("/")
    state = f"{folder}\n{folder_state(spark, f'{folder}/transfers.parquet')}"
    return session_folder(spark, f"store-{hashlib.sha1(state.encode('utf-8')).hexdigest()[:12]}")


def write_feature_set(spark: SparkSession, fs: ENC.FeatureSet, folder: str, partition_by=("year",)) -> None:
    """Write the table (vectors keep their slot metadata), the fitted stages and the slot names."""
    try:
        write_features(fs.table, f"{folder}/table", partition_by)
    finally:
        fs.release()
    save_model(fs.model, f"{folder}/pipeline")
    if fs.group_stats is not None:
        fs.group_stats.write.parquet(f"{folder}/statistics")
    fs.slots(spark).coalesce(1).write.parquet(f"{folder}/slots")


def _feature_folder(spark: SparkSession, data_dir: str, layout: str) -> str:
    def build(folder: str) -> None:
        if layout == "full":
            fs = ENC.features_full(clean(spark, data_dir))
        elif layout == "basic":
            fs = ENC.features_basic(load(spark, data_dir, "transfers"))
        else:
            fs = ENC.features_safe(clean(spark, data_dir))
        write_feature_set(spark, fs, folder, ("year",))

    with _BUILD_LOCK:
        return built_once(spark, f"{store(spark, data_dir)}/features-{layout}", build)


def feature_table(spark: SparkSession, data_dir: str, layout: str = "full") -> DataFrame:
    """The feature table of ``layout`` ('full', 'basic' or 'safe'), built once per session."""
    return spark.read.parquet(f"{_feature_folder(spark, data_dir, layout)}/table")


def feature_slots(spark: SparkSession, data_dir: str, layout: str = "full") -> DataFrame:
    return spark.read.parquet(f"{_feature_folder(spark, data_dir, layout)}/slots")


def build_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook feature table of valid sales: 17 numeric slots and five one-hot blocks, scaled."""
    t = feature_table(spark, data_dir, "full")
    return t.select("transaction_id", "label", vector_to_array("features").alias("features"), "year",
                    "property_type", "postcode_area")


def build_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script feature table: five calendar slots and three untrimmed one-hot blocks, scaled."""
    t = feature_table(spark, data_dir, "basic")
    return t.select("transaction_id", "label", vector_to_array("features").alias("features"))


def build_features_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free feature table: no label ratios, every statistic fitted on training rows."""
    t = feature_table(spark, data_dir, "safe")
    return t.select("transaction_id", "label", vector_to_array("features").alias("features"), "year", "split",
                    "property_type", "postcode_area")


def is_train(col: str = "transaction_id"):
    return keep_fraction(keyed_bucket(col, presets.SPLIT_SALT), 0.8)


def training_rows(features: DataFrame) -> DataFrame:
    """History rows in the keyed train split."""
    return features.filter((F.col("year") <= F.lit(presets.TRAIN_TO)) & is_train())


def validation_rows(features: DataFrame) -> DataFrame:
    return features.filter((F.col("year") <= F.lit(presets.TRAIN_TO)) & ~is_train())


def test_rows(features: DataFrame) -> DataFrame:
    return features.filter(F.col("year") == F.lit(presets.TEST_YEAR))


def later_rows(features: DataFrame) -> DataFrame:
    return features.filter(F.col("year") >= F.lit(presets.TEST_YEAR)).withColumn(
        "split", F.when(F.col("year") == F.lit(presets.TEST_YEAR), F.lit("test")).otherwise(F.lit("future")))


def fit_log_path(spark: SparkSession, data_dir: str) -> str:
    return f"{store(spark, data_dir)}/fits"


def fit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TR.FIT_LOG_SCHEMA).parquet(fit_log_path(spark, data_dir))


def model_path(spark: SparkSession, data_dir: str, name: str, layout: str = "full") -> str:
    prefix = "" if layout == "full" else f"{layout}-"
    return f"{store(spark, data_dir)}/models/{prefix}{_slug(name)}"


def layout_rows(features: DataFrame, layout: str, split: str) -> DataFrame:
    """Rows of one split ('train', 'validation' or 'test') of a feature table."""
    if layout == "safe":
        return features.filter(F.col("split") == F.lit(split))
    return {"train": training_rows, "validation": validation_rows, "test": test_rows}[split](features)


def ensure_model(spark: SparkSession, data_dir: str, name: str, layout: str = "full"):
    """The saved model ``name`` of a feature layout, fitted, saved and logged first when missing."""
    with _BUILD_LOCK:
        return _ensure_model(spark, data_dir, name, layout)


def _ensure_model(spark: SparkSession, data_dir: str, name: str, layout: str):
    if name == "Tuned RF":
        return load_model(f"{_tuning_folder(spark, data_dir)}/model", "cross_validated")

    def build(folder: str) -> None:
        rows = layout_rows(feature_table(spark, data_dir, layout), layout, "train")
        fit = TR.fit_timed(name, TR.make_estimator(name), rows)
        save_model(fit.model, folder)
        if layout == "full":
            TR.record_fit(spark, fit, fit_log_path(spark, data_dir))

    return load_model(built_once(spark, model_path(spark, data_dir, name, layout), build), MODEL_KINDS[name])


def tuning_sample(features: DataFrame) -> DataFrame:
    """Training rows whose second keyed bucket falls in the 10% tuning sample."""
    return training_rows(features).filter(
        keep_fraction(keyed_bucket("transaction_id", presets.TUNING_SAMPLE_SALT), presets.TUNING_FRACTION))


def _tuning_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder of the tuned forest and the report of its search, which runs when there is none."""

    def build(folder: str) -> None:
        result = TR.tune_forest(tuning_sample(feature_table(spark, data_dir)))
        save_model(result.cv_model, f"{folder}/model")
        TR.tuning_report(spark, result).coalesce(1).write.parquet(f"{folder}/report")
        TR.record_fit(spark, TR.Fit("Tuned RF", result.best_model, result.seconds, result.train_rows,
                                    result.settings), fit_log_path(spark, data_dir))

    with _BUILD_LOCK:
        return built_once(spark, model_path(spark, data_dir, "Tuned RF"), build)


def _predict_test(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = ensure_model(spark, data_dir, name)
    return TR.predict(model, test_rows(feature_table(spark, data_dir)))


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net linear model on the training rows; test-year predictions."""
    return _predict_test(spark, data_dir, "Linear Regression")


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree on the training rows; test-year predictions."""
    return _predict_test(spark, data_dir, "Decision Tree")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the training rows; test-year predictions."""
    return _predict_test(spark, data_dir, "Random Forest")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the training rows; test-year predictions."""
    return _predict_test(spark, data_dir, "GBT")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated forest grid on the tuning sample: one row per setting, the winner flagged."""
    return spark.read.schema(TR.TUNING_SCHEMA).parquet(f"{_tuning_folder(spark, data_dir)}/report")


def refit_tuned_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned forest, fitted on its 10% sample, beside the same settings fitted on all training rows.

    Both are scored on the test year; the refitted forest is saved.
    """
    best = tune_forest(spark, data_dir).filter("is_best").first()
    settings = (best["num_trees"], best["max_depth"], best["min_instances_per_node"])
    feats = feature_table(spark, data_dir)
    fit = TR.fit_timed("Refitted RF", TR.forest_with(*settings), training_rows(feats))
    save_model(fit.model, f"{run_folder(spark, 'refitted_forest')}/model")
    metrics = _metrics_on({"sample": ensure_model(spark, data_dir, "Tuned RF"), "all": fit.model}, test_rows(feats))
    fitted = spark.createDataFrame(
        [("sample", *settings, tuning_sample(feats).count()), ("all", *settings, fit.train_rows)],
        "fitted_on string, num_trees int, max_depth int, min_instances_per_node int, train_rows bigint")
    return fitted.join(metrics.select(F.col("model").alias("fitted_on"), "rmse", "r2", "mae"), "fitted_on", "left")


def saved_fit(spark: SparkSession, data_dir: str, name: str) -> TR.Fit:
    """The saved model ``name`` on all training rows with what the fit log says of it, fitted first when missing."""
    model = ensure_model(spark, data_dir, name)
    last = fit_log(spark, data_dir).filter(F.col("model") == F.lit(name)).orderBy(F.desc("fitted_at")).first()
    return TR.Fit(name, model, last.training_seconds, last.train_rows, last.settings)


def _size_curve(spark: SparkSession, data_dir: str) -> list[tuple]:
    feats = feature_table(spark, data_dir)
    return TR.training_size_curve(training_rows(feats), validation_rows(feats),
                                  whole=saved_fit(spark, data_dir, "Random Forest"))


def training_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest fitted on nested 10/20/50/100% keyed samples: size, fit time, validation RMSE."""
    rows = _size_curve(spark, data_dir)
    out = spark.createDataFrame(rows, TR.CURVE_SCHEMA)
    export_report(out, f"{run_folder(spark, 'training_size_curve')}/training_size_curve.csv")
    return out


def all_models(spark: SparkSession, data_dir: str) -> dict:
    return {name: ensure_model(spark, data_dir, name) for name in presets.MODEL_ORDER}


SCORED_KEEP = ("transaction_id", "split", "year", "property_type", "postcode_area", "label")


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloaded models score the test and future years into one long predictions table."""
    models = all_models(spark, data_dir)
    scored = TR.score_long(models, later_rows(feature_table(spark, data_dir)), SCORED_KEEP)
    path = f"{run_folder(spark, 'predictions')}/scored"
    scored.write.partitionBy("model").parquet(path)
    return spark.read.parquet(path).select("model", *SCORED_KEEP, "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every slot in each tree model, named by source column, ranked."""
    models = {n: ensure_model(spark, data_dir, n) for n in TR.TREE_MODELS}
    imp = TR.importances(spark, models)
    slots = feature_slots(spark, data_dir)
    w = Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("slot"))
    # One row per slot: the same size as the importance vectors held by the driver.
    out = imp.join(F.broadcast(slots), "slot", "left").withColumn("rank", F.row_number().over(w)).select(
        "model", "slot", "feature", "source_column", "importance", F.col("rank").cast("int"))
    out = out.cache()
    export_report(out, f"{run_folder(spark, 'feature_importance')}/feature_importance.csv")
    return out


def _metrics_on(models: dict, rows: DataFrame) -> DataFrame:
    scored = TR.score_long(models, rows, ("transaction_id", "label"))
    return EV.regression_metrics(scored, by=("model",))


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, time, save and compare the five models; also score the future years and sweep sizes."""
    models = all_models(spark, data_dir)
    feats = feature_table(spark, data_dir)
    m = _metrics_on(models, test_rows(feats))
    fits = EV.latest_fits(fit_log(spark, data_dir)).select("model", "training_seconds")
    side, _ = G.bounded_broadcast(fits)
    out = m.join(side, "model", "left").select(
        F.col("model").alias("Model"), F.col("rmse").alias("RMSE"), F.col("r2").alias("R2"),
        F.col("mae").alias("MAE"), F.col("training_seconds").alias("Training_Time")).cache()
    folder = run_folder(spark, "training")
    export_report(out, f"{folder}/model_performance.csv")
    future = later_rows(feats).filter(F.col("split") == F.lit("future"))
    TR.predict(models["Tuned RF"], future, ("transaction_id", "year", "label")).write.parquet(f"{folder}/future")
    export_report(spark.createDataFrame(_size_curve(spark, data_dir), TR.CURVE_SCHEMA), f"{folder}/training_size_curve.csv")
    return out


def select_on_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the model with the least validation RMSE; report it alone on the test year."""
    models = all_models(spark, data_dir)
    feats = feature_table(spark, data_dir)
    val = _metrics_on(models, validation_rows(feats))
    best = val.filter(F.col("rmse").isNotNull()).orderBy(
        F.asc("rmse"), EV.model_rank(F.col("model")), F.col("model")).first()
    name = best["model"]
    t = _metrics_on({name: models[name]}, test_rows(feats)).first()
    return spark.createDataFrame(
        [(name, float(best["rmse"]), t["rmse"], t["r2"], t["mae"])],
        "model string, validation_rmse double, test_rmse double, test_r2 double, test_mae double")


def safe_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four regressors on the leak-free layout beside the same models on the notebook layout.

    Each layout's models are scored on its own validation and test rows; the
    gap between the two layouts is what the label-derived ratio slots are worth.
    """
    out = None
    for layout in ("safe", "full"):
        feats = feature_table(spark, data_dir, layout)
        models = {n: ensure_model(spark, data_dir, n, layout) for n in MODEL_KINDS}
        val = _metrics_on(models, layout_rows(feats, layout, "validation")).select(
            "model", F.col("rmse").alias("validation_rmse"))
        test = _metrics_on(models, layout_rows(feats, layout, "test")).select(
            "model", F.col("rmse").alias("test_rmse"), F.col("r2").alias("test_r2"), F.col("mae").alias("test_mae"))
        part = val.join(test, "model", "full").withColumn("layout", F.lit(layout))
        out = part if out is None else out.unionByName(part)
    return out.select("model", "layout", "validation_rmse", "test_rmse", "test_r2", "test_mae")


def save_price_model(spark: SparkSession, data_dir: str) -> str:
    """Save the leak-free forest with the encoding and price statistics it needs, in one new folder."""
    features = _feature_folder(spark, data_dir, "safe")
    folder = run_folder(spark, "price_model")
    save_model(ensure_model(spark, data_dir, "Random Forest", "safe"), f"{folder}/forest")
    save_model(PipelineModel.load(f"{features}/pipeline"), f"{folder}/encoding")
    spark.read.parquet(f"{features}/statistics").write.parquet(f"{folder}/statistics")
    return folder


def fit_price_model(spark: SparkSession, sales: DataFrame) -> str:
    """Write the leak-free features of clean ``sales`` and a forest fitted on them, in one new folder that :func:`score_sales` reads."""
    folder = run_folder(spark, "price_model")
    fs = ENC.features_safe(sales)
    try:
        write_features(fs.table, f"{folder}/features")
    finally:
        fs.release()
    save_model(fs.model, f"{folder}/encoding")
    fs.group_stats.write.parquet(f"{folder}/statistics")
    train = spark.read.parquet(f"{folder}/features").filter(F.col("split") == F.lit("train"))
    save_model(TR.train_forest(train).model, f"{folder}/forest")
    return folder


def score_sales(spark: SparkSession, model_folder: str, sales: DataFrame, keep=None) -> DataFrame:
    """``prediction`` for clean, dated sales, from what :func:`save_price_model` saved and nothing else.

    It comes beside all columns of ``sales``, or beside the columns ``keep``, which may include ``features``.
    """
    encoded = ENC.encode_new_sales(sales, spark.read.parquet(f"{model_folder}/statistics"),
                                   PipelineModel.load(f"{model_folder}/encoding"))
    return load_model(f"{model_folder}/forest", "forest").transform(encoded).select(*(keep or sales.columns), "prediction")


def new_sales(feed: DataFrame) -> DataFrame:
    """Sales that a change feed registers: neither changes nor deletions, repeats once, clean and dated."""
    added = ~F.coalesce(F.col("record_status").isin("C", "D"), F.lit(False))
    return date_columns(clean_columns(feed.filter(added).distinct())).filter(F.col("date_of_transfer").isNotNull())


def score_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the feed's new sales with the saved model, without a refit, and write the predictions."""
    folder = save_price_model(spark, data_dir)
    scored = score_sales(spark, folder, new_sales(load(spark, data_dir, "transfer_updates")))
    path = f"{run_folder(spark, 'new_sales')}/predictions"
    scored.select("line_no", "transaction_id", "published_at", "price", "prediction").write.parquet(path)
    return spark.read.parquet(path)


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """What made the price estimate of each test-year sale high or low, by input column of the saved model."""
    folder = save_price_model(spark, data_dir)
    sales = filter_valid_prices(clean_transfers(dedupe_transfers(load(spark, data_dir, "transfers"))))
    scored = score_sales(spark, folder, sales.filter(F.col("year") == presets.TEST_YEAR), keep=("transaction_id", "features"))
    inputs = [r.source_column for r in feature_slots(spark, data_dir, "safe").orderBy("slot").collect()]
    # A sale takes far longer to explain than to read, so the rows are spread over all shuffle partitions, however small.
    spread_out = scored.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "transaction_id")
    reasons = explain(spread_out, forest_nodes(spark, f"{folder}/forest"), inputs)
    return reasons.select("transaction_id", "input", "contribution", "base", "prediction")


def features_extract(spark: SparkSession, data_dir: str, n: int = 1_000) -> DataFrame:
    """First rows of the full feature table by id, label and features, written as one CSV."""
    t = build_features_full(spark, data_dir).select("transaction_id", "label", "features")
    out = t.orderBy("transaction_id", "label", "features").limit(n).cache()
    export_report(out.withColumn("features", vector_text("features")),
                  f"{run_folder(spark, 'features_extract')}/features_extract.csv")
    return out
