"""The one-call job: raw CSV to clean table, features, a saved forest and test metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.operators import encoding as ENC
from pricewise.operators import evaluation as EV
from pricewise.operators import training as TR
from pricewise.plans.ingest import ingest_permissive
from pricewise.sources.models import save_model
from pricewise.sources.tables import write_features


class PipelineError(RuntimeError):
    """A stage failed; ``stage`` names it and the cause is chained."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def run_pipeline(spark: SparkSession, csv_path: str, out_root: str,
                 forest_params: dict = presets.SCRIPT_FOREST_PARAMS) -> DataFrame:
    """Land CSV files, build the basic features, fit the forest on history, report the test year.

    Stages pass data only through written tables. Any failure raises
    :class:`PipelineError` naming the stage.
    """
    stage = "ingest"
    try:
        landed, loaded = ingest_permissive(spark, csv_path, f"{out_root}/clean", f"{out_root}/load_report.csv")
        stage = "features"
        fs = ENC.features_basic(landed.select(*presets.RAW_COLUMNS))
        try:
            write_features(fs.table, f"{out_root}/features", ("year",))
        finally:
            fs.release()
        save_model(fs.model, f"{out_root}/feature_pipeline")
        feats = spark.read.parquet(f"{out_root}/features")
        feature_rows = feats.count()
        stage = "train"
        history = feats.filter(F.col("year") <= F.lit(presets.TRAIN_TO))
        fit = TR.fit_timed("Random Forest", TR.make_estimator("Random Forest", **{
            "numTrees": forest_params["numTrees"], "maxDepth": forest_params["maxDepth"],
            "seed": forest_params["seed"], "minInstancesPerNode": 1, "subsamplingRate": 1.0}), history)
        save_model(fit.model, f"{out_root}/forest")
        stage = "evaluate"
        test = feats.filter(F.col("year") == F.lit(presets.TEST_YEAR))
        m = EV.regression_metrics(TR.predict(fit.model, test).withColumn("__all", F.lit(1)), by=("__all",))
        return m.select(F.lit(loaded).cast("bigint").alias("rows_loaded"),
                        F.lit(feature_rows).cast("bigint").alias("feature_rows"),
                        F.col("n").alias("test_rows"), "rmse", "r2", "mae")
    except PipelineError:
        raise
    except Exception as e:
        raise PipelineError(stage, e) from e


def main(argv: list[str] | None = None) -> int:
    """``python -m pricewise.plans.end_to_end CSV_FOLDER OUTPUT_FOLDER``: 0 on success, 1 on any stage error."""
    import sys

    from pyspark.sql import SparkSession

    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m pricewise.plans.end_to_end CSV_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("pricewise-pipeline").getOrCreate()
    try:
        row = run_pipeline(spark, args[0], args[1]).first()
        print(row.asDict())
        return 0
    except PipelineError as e:
        print(f"failed: {e}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    raise SystemExit(main())
