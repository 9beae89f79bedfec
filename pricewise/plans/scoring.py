"""Jobs over the predictions table and the fit log: accuracy and error reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import evaluation as EV
from pricewise.plans.common import load
from pricewise.session import run_folder
from pricewise.sources.tables import export_report


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scored_transfers")


def _test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.add_prediction_errors(EV.test_rows(scored(spark, data_dir)))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors, error category and price band of every scored sale."""
    return EV.add_prediction_errors(scored(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared of every model on every split."""
    return EV.regression_metrics(scored(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year comparison of the models with their latest training time, also written as CSV."""
    out = EV.compare_models(scored(spark, data_dir), load(spark, data_dir, "model_fits")).cache()
    export_report(out, f"{run_folder(spark, 'compare_models')}/compare_models.csv")
    return out


def out_of_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the tuned model on the years after the test year."""
    return EV.out_of_time_metrics(scored(spark, data_dir))


def error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of absolute error and mean percentage error per model."""
    return EV.error_stats(_test_errors(spark, data_dir))


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year predictions per model and error category."""
    return EV.error_distribution(_test_errors(spark, data_dir))


def error_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year error per model and property type."""
    return EV.error_by_type(_test_errors(spark, data_dir))


def worst_regions(spark: SparkSession, data_dir: str, more_than: int = 100, k: int = 20) -> DataFrame:
    """The areas with the largest mean test-year error per model."""
    return EV.worst_regions(_test_errors(spark, data_dir), more_than, k)


def error_by_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year error per model and band of the actual price."""
    return EV.error_by_price_range(_test_errors(spark, data_dir))


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and exact median of residuals per model on the test year."""
    return EV.residual_stats(_test_errors(spark, data_dir))


def paired_error_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired t-test of the untuned against the tuned forest's absolute errors."""
    return EV.paired_error_test(_test_errors(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the highest test-year R squared."""
    return EV.best_model(scored(spark, data_dir))


def prediction_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 1% sample of the tuned model's test-year predictions, written as one CSV."""
    out = EV.prediction_extract(_test_errors(spark, data_dir)).cache()
    export_report(out, f"{run_folder(spark, 'prediction_extract')}/prediction_extract.csv")
    return out


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the best model, also written as CSV."""
    out = EV.evaluation_summary(scored(spark, data_dir)).cache()
    export_report(out, f"{run_folder(spark, 'evaluation_summary')}/evaluation_summary.csv")
    return out


def write_evaluation_reports(scored_df: DataFrame, fits: DataFrame, out_dir: str) -> DataFrame:
    """Write every error report of the test year as one CSV each; return the summary row.

    The test rows with their errors are persisted once and shared by all
    reports; a lost executor's blocks are recomputed from the scan.
    """
    errors = EV.add_prediction_errors(EV.test_rows(scored_df)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = EV.evaluation_summary(scored_df).cache()
        reports = {
            "compare_models": EV.compare_models(scored_df, fits),
            "error_stats": EV.error_stats(errors),
            "error_distribution": EV.error_distribution(errors),
            "error_by_type": EV.error_by_type(errors),
            "worst_regions": EV.worst_regions(errors),
            "error_by_price_range": EV.error_by_price_range(errors),
            "residual_stats": EV.residual_stats(errors),
            "paired_error_test": EV.paired_error_test(errors),
            "prediction_extract": EV.prediction_extract(errors),
            "evaluation_summary": summary,
        }
        orders = {
            "error_distribution": ["model", F.desc("count"), "error_category"],
            "error_by_type": ["model", F.asc_nulls_last("property_type")],
            "worst_regions": ["model", "rank"],
            "error_by_price_range": ["model", F.asc_nulls_last("band_order")],
        }
        for name, df in reports.items():
            export_report(df, f"{out_dir}/{name}.csv", order_by=orders.get(name))
        return summary
    finally:
        errors.unpersist()


def evaluation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-analysis job: every report written as CSV, the summary row returned."""
    out = run_folder(spark, "evaluation_reports")
    return write_evaluation_reports(scored(spark, data_dir), load(spark, data_dir, "model_fits"), out)


def regional_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction, label and error by model, area, type and year."""
    return EV.regional_predictions(prediction_errors(spark, data_dir))


def error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of absolute error per model and type on the test year."""
    return EV.error_box_stats(_test_errors(spark, data_dir))


def slice_predictions(spark: SparkSession, data_dir: str, years=(2023, 2024), property_types=("D", "F"),
                      price_ranges=("200k-400k", "400k-600k"), areas=None) -> DataFrame:
    """Scored rows matching the chosen years, types, bands and areas."""
    return EV.slice_predictions(prediction_errors(spark, data_dir), years, property_types, price_ranges, areas)


def residual_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual statistics per 50,000-wide prediction bin on the test year."""
    return EV.residual_bins(_test_errors(spark, data_dir))


def predictions_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 10,000 test predictions of the tuned model by id, written as one CSV."""
    out = EV.predictions_head(scored(spark, data_dir)).cache()
    export_report(out, f"{run_folder(spark, 'predictions_head')}/predictions_head.csv")
    return out


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A range for every future prediction that should hold the actual price nine times in ten."""
    return EV.price_intervals(scored(spark, data_dir))
