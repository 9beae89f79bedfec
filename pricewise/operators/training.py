"""Fitting, tuning and applying the price regressors.

Fits are MLlib estimators: the data stays partitioned on the executors, which
return sufficient statistics (gradients, split histograms) to the driver;
only the fitted model lives there. Training frames are persisted around
repeated passes and released afterwards.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import presets
from pricewise.functions.hashing import keep_fraction, keyed_bucket
from pricewise.operators.reasons import forest_nodes
from pricewise.session import run_folder
from pricewise.sources.models import save_model

ESTIMATORS = {
    "Linear Regression": (LinearRegression, presets.LINEAR_PARAMS, "linear"),
    "Decision Tree": (DecisionTreeRegressor, presets.TREE_PARAMS, "tree"),
    "Random Forest": (RandomForestRegressor, presets.FOREST_PARAMS, "forest"),
    "GBT": (GBTRegressor, presets.GBT_PARAMS, "gbt"),
}
EXECUTION = {"Decision Tree": presets.TREE_EXECUTION, "Random Forest": presets.TREE_EXECUTION,
             "GBT": presets.GBT_EXECUTION}
TREE_MODELS = ("Decision Tree", "Random Forest", "GBT", "Tuned RF")


def make_estimator(name: str, **overrides):
    cls, params, _ = ESTIMATORS[name]
    return cls(featuresCol="features", labelCol="label", **{**EXECUTION.get(name, {}), **params, **overrides})


def forest_with(num_trees: int, max_depth: int, min_instances_per_node: int, seed: int = 42) -> RandomForestRegressor:
    """A forest with the settings of one row of the tuning report."""
    return RandomForestRegressor(featuresCol="features", labelCol="label", seed=seed, numTrees=num_trees, maxDepth=max_depth,
                                 minInstancesPerNode=min_instances_per_node, **presets.TREE_EXECUTION)


def settings_text(params: dict) -> str:
    return ";".join(f"{k}={v}" for k, v in params.items())


@dataclass
class Fit:
    name: str
    model: object
    seconds: float
    train_rows: int
    settings: str


#: Most rows of a partition of training data, and what the number of partitions is a multiple of: 2, 3, 4, 6 and 12
#: cores then finish a pass together, instead of waiting for one task too many.
PARTITION_ROWS, PARTITIONS = 100_000, 12
#: The same for each of the fits that a search runs at once.
SEARCH_PARTITIONS = 2


def settled(rows: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """``rows`` in a multiple of ``partitions`` and an order that only their ids, labels and number decide.

    Tree learners sample by partition, so the same rows give the same model
    on any number of cores and however they were stored. Rows of similar label mostly end in the same
    tree nodes, so side by side they find the statistics of those nodes still in the processor's cache.
    """
    n = partitions * max(1, -(-rows.count() // (partitions * PARTITION_ROWS)))
    return rows.repartition(n, "transaction_id").sortWithinPartitions("label", "transaction_id")


def fit_timed(name: str, estimator, train: DataFrame, settings: str | None = None) -> Fit:
    """Fit ``estimator`` on ``train``, persisted for the fit's passes; time the fit alone."""
    data = settled(train).select("features", F.col("label").cast("double").alias("label")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        rows = data.count()
        start = time.perf_counter()
        model = estimator.fit(data)
        seconds = time.perf_counter() - start
    finally:
        data.unpersist()
    if settings is None:
        settings = settings_text({p.name: v for p, v in estimator.extractParamMap().items()
                                  if p.name not in ("featuresCol", "labelCol", "predictionCol")})
    return Fit(name, model, seconds, rows, settings)


def train_linear(train: DataFrame, **params) -> Fit:
    return fit_timed("Linear Regression", make_estimator("Linear Regression", **params), train)


def train_tree(train: DataFrame, **params) -> Fit:
    return fit_timed("Decision Tree", make_estimator("Decision Tree", **params), train)


def train_forest(train: DataFrame, **params) -> Fit:
    return fit_timed("Random Forest", make_estimator("Random Forest", **params), train)


def train_gbt(train: DataFrame, **params) -> Fit:
    return fit_timed("GBT", make_estimator("GBT", **params), train)


FIT_LOG_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("fitted_at", T.TimestampType()),
    T.StructField("training_seconds", T.DoubleType()), T.StructField("train_rows", T.LongType()),
    T.StructField("settings", T.StringType()),
])


def record_fit(spark: SparkSession, fit: Fit, log_path: str) -> None:
    """Append one row to the fit log, in the layout of ``model_fits``."""
    import datetime as dt

    row = (fit.name, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), float(fit.seconds),
           int(fit.train_rows), fit.settings)
    spark.createDataFrame([row], FIT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def predict(model, rows: DataFrame, keep=("transaction_id", "label")) -> DataFrame:
    return model.transform(rows).select(*keep, "prediction")


TUNING_SCHEMA = T.StructType([
    T.StructField("num_trees", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_instances_per_node", T.IntegerType()), T.StructField("avg_rmse", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


@dataclass
class Tuning:
    cv_model: object
    report: list
    seconds: float
    train_rows: int
    settings: str

    @property
    def best_model(self):
        return self.cv_model.bestModel


def values_by_depth(nodes: dict[int, tuple], depths: list[int]) -> list[list[float]]:
    """For each leaf of a tree, from left to right, its estimate if the tree had stopped growing at each of ``depths``.

    ``nodes`` is a tree of :func:`pricewise.operators.reasons.forest_nodes`.
    """
    found, todo = [], [(0, 0, [])]
    while todo:
        number, depth, path = todo.pop()
        slot, _, left, right, _, value = nodes[number]
        path = [*path, value]
        if slot < 0:
            found.append([path[min(d, depth)] for d in depths])
        else:
            todo += [(right, depth + 1, path), (left, depth + 1, path)]
    return found


def nested_errors(model, trees: list[dict[int, tuple]], rows: DataFrame, counts: list[int], depths: list[int]) -> np.ndarray:
    """RMSE on ``rows`` of the forests inside ``model``: its first trees, by ``counts``, cut off at ``depths``.

    How a tree splits does not depend on how deep it may grow, nor on the other trees. So
    these are forests of their own, each as one fitted with that number of trees and that depth.
    """
    values = [np.array(values_by_depth(t, depths)) for t in trees]
    first = np.cumsum([0, *map(len, values)])[:-1]
    values = np.concatenate(values)
    names = [f"s{i}" for i in range(len(counts) * len(depths))]

    def squares(batches):
        for batch in batches:
            if len(batch):
                leaves = np.stack(batch["leaves"].to_list()).astype(np.int64) + first
                total = np.zeros((len(batch), len(depths)))
                sums, at = [], 0
                for n in counts:
                    for tree in range(at, n):
                        total += values[leaves[:, tree]]
                    at = n
                    sums += list(((total / n - batch["label"].to_numpy()[:, None]) ** 2).sum(axis=0))
                yield pd.DataFrame([[len(batch), *sums]], columns=["n", *names])

    placed = model.copy().setLeafCol("leaves").transform(rows).select("label", vector_to_array("leaves").alias("leaves"))
    n, *sums = placed.mapInPandas(squares, "n long, " + ", ".join(f"{c} double" for c in names)).agg(
        *[F.sum(c) for c in ("n", *names)]).first()
    if not n:
        raise ValueError("a fold of the tuning sample is empty")
    return np.sqrt(np.array(sums) / n).reshape(len(counts), len(depths))


def tune_forest(sample: DataFrame, grid=None, folds: int = presets.TUNING_FOLDS, seed: int = 42,
                parallelism: int = presets.TUNING_PARALLELISM, fold_salt: str = presets.FOLD_SALT) -> Tuning:
    """Cross-validated grid search of the forest; the winner is refitted on the whole sample.

    Folds come from a keyed hash of ``transaction_id`` (rows sharing an id
    share a fold), so they do not depend on partitioning. Settings are
    ordered by trees, depth, then leaf rows, and the first least mean RMSE
    wins, which breaks ties towards the smaller forest.

    A forest holds those with fewer trees and less depth. So for each fold and
    number of leaf rows only the largest is fitted, and :func:`nested_errors` tests every setting on it.

    Every partition of a fit keeps and sends statistics of all tree nodes, however few its rows. So the
    fits of the search run side by side on few partitions each; the winner's fit, alone, has one for every core.
    """
    spark, grid = sample.sparkSession, grid or presets.TUNING_GRID
    counts, depths, least = (sorted(grid[k]) for k in ("numTrees", "maxDepth", "minInstancesPerNode"))
    rf = RandomForestRegressor(featuresCol="features", labelCol="label", seed=seed, **presets.TUNING_EXECUTION)
    combos = [(t, d, l) for t in counts for d in depths for l in least]
    maps = [{rf.numTrees: t, rf.maxDepth: d, rf.minInstancesPerNode: l} for t, d, l in combos]
    data = settled(sample, SEARCH_PARTITIONS).select(
        "transaction_id", "features", F.col("label").cast("double").alias("label"),
        (keyed_bucket("transaction_id", fold_salt, folds)).alias("fold"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    folder = run_folder(spark, "tuning")

    def errors(case: tuple[int, int]) -> np.ndarray:
        fold, leaf = case
        largest = {rf.numTrees: counts[-1], rf.maxDepth: depths[-1], rf.minInstancesPerNode: leaf}
        model = rf.fit(data.filter(F.col("fold") != fold), largest)
        save_model(model, f"{folder}/{fold}-{leaf}")
        return nested_errors(model, forest_nodes(spark, f"{folder}/{fold}-{leaf}"), data.filter(F.col("fold") == fold), counts, depths)

    try:
        rows = data.count()
        start = time.perf_counter()
        with ThreadPool(parallelism) as pool:
            found = pool.map(inheritable_thread_target(spark)(errors), [(f, l) for l in least for f in range(folds)], chunksize=1)
        # By leaf rows, fold, trees and depth; the mean over the folds, in the order of the settings.
        metrics = np.array(found).reshape(len(least), folds, len(counts), len(depths)).mean(axis=1).transpose(1, 2, 0).ravel().tolist()
        best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
        cv_model = CrossValidatorModel(rf.fit(settled(data), maps[best]), metrics)
        seconds = time.perf_counter() - start
    finally:
        data.unpersist()
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    for name, value in (("estimator", rf), ("estimatorParamMaps", maps), ("evaluator", evaluator), ("numFolds", folds),
                        ("foldCol", "fold"), ("seed", seed)):
        cv_model.set(cv_model.getParam(name), value)
    report = [(t, d, l, float(m), i == best) for i, ((t, d, l), m) in enumerate(zip(combos, metrics))]
    t, d, l = combos[best]
    settings = settings_text({"numTrees": t, "maxDepth": d, "minInstancesPerNode": l, "seed": seed,
                              "folds": folds, "grid": json.dumps(grid, sort_keys=True)})
    return Tuning(cv_model, report, seconds, rows, settings)


def tuning_report(spark: SparkSession, tuning: Tuning) -> DataFrame:
    """Every setting of a search with its mean RMSE over the folds; the winner flagged."""
    return spark.createDataFrame(tuning.report, TUNING_SCHEMA)


CURVE_SCHEMA = T.StructType([
    T.StructField("sample_fraction", T.DoubleType()), T.StructField("sample_size", T.LongType()),
    T.StructField("training_time", T.DoubleType()), T.StructField("validation_rmse", T.DoubleType()),
])


def rmse(model, rows: DataFrame) -> float | None:
    e = F.col("label").cast("double") - F.col("prediction")
    r = model.transform(rows).agg(F.sqrt(F.avg(e * e)).alias("rmse")).first()
    return r["rmse"]


def training_size_curve(train: DataFrame, validation: DataFrame, fractions=presets.CURVE_FRACTIONS,
                        salt: str = presets.CURVE_SALT, estimator_name: str = "Random Forest",
                        whole: Fit | None = None) -> list[tuple]:
    """Refit on nested keyed samples of the training rows; time each fit, score validation rows.

    ``whole`` is a fit of the same estimator on all of ``train``, if there is one: it stands for the fraction 1.
    """
    out = []
    keyed = train.withColumn("__b", keyed_bucket("transaction_id", salt))
    for f in fractions:
        if f == 1 and whole:
            fit = whole
        else:
            sample = keyed.filter(keep_fraction(F.col("__b"), f))
            fit = fit_timed(estimator_name, make_estimator(estimator_name), sample)
        out.append((float(f), int(fit.train_rows), float(fit.seconds), rmse(fit.model, validation)))
    return out


def score_long(models: dict, rows: DataFrame, keep) -> DataFrame:
    """Score ``rows`` with every model in one pass and return one row per model and input row.

    The models are chained, each writing its own prediction column, and the
    columns are then unpivoted: the rows are read once, not once per model.
    """
    df = rows
    cols = []
    for i, (name, model) in enumerate(models.items()):
        col = f"__p{i}"
        m = model.copy()
        m.setPredictionCol(col)
        df = m.transform(df)
        cols.append((name, col))
    pairs = F.array(*[F.struct(F.lit(n).alias("model"), F.col(c).alias("prediction")) for n, c in cols])
    return df.select(*keep, F.inline(pairs)).select("model", *keep, "prediction")


IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("slot", T.IntegerType()),
    T.StructField("importance", T.DoubleType()),
])


def importances(spark: SparkSession, models: dict) -> DataFrame:
    """(model, slot, importance) for every slot of every tree model; the vectors are model state."""
    rows = []
    for name, model in models.items():
        vec = model.featureImportances.toArray()
        rows.extend((name, int(i), float(v)) for i, v in enumerate(vec))
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)
