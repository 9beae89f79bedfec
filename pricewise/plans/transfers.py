"""Jobs over the sales file: cleaning, profiling, group statistics and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.functions.dates import calendar_columns
from pricewise.functions.location import prefix, presence_flag
from pricewise.operators import clean as C
from pricewise.operators import groups as G
from pricewise.operators import profile as PR
from pricewise.operators import splits as S
from pricewise.plans.common import clean
from pricewise.session import run_folder
from pricewise.sources.tables import export_report


def clean_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed and dated sales, one per raw row."""
    return clean(spark, data_dir)


def filter_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales whose price can be a training label."""
    return C.filter_valid_prices(clean(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each sale's date."""
    cal = calendar_columns("date_of_transfer")
    return clean(spark, data_dir).select(
        "transaction_id", "date_of_transfer",
        *[cal[c].alias(c) for c in ("year", "month", "quarter", "day_of_week", "days_since_2019", "is_weekend")],
    )


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode prefixes and address presence flags of each sale."""
    return clean(spark, data_dir).select(
        "transaction_id", "postcode",
        prefix("postcode", 2).alias("postcode_area"),
        prefix("postcode", 4).alias("postcode_district"),
        presence_flag("locality").alias("has_locality"),
        presence_flag("street").alias("has_street"),
    )


def area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price mean, row count and sample deviation per postcode area."""
    return G.area_stats(clean(spark, data_dir))


def district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price mean and row count per administrative district."""
    return G.district_stats(clean(spark, data_dir))


def type_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per property type and year."""
    return G.type_year_stats(clean(spark, data_dir))


def type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and row count per property type."""
    return G.type_stats(clean(spark, data_dir))


def group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statistics and price ratios attached to every sale, gaps filled with 0."""
    out = G.add_group_features(clean(spark, data_dir))
    return out.select("transaction_id", "price", *presets.GROUP_SLOTS, *presets.RATIO_SLOTS)


def category_index_table(clean_df: DataFrame, cols=presets.FULL_CATEGORIES) -> DataFrame:
    """The value-to-index map of each category column, as a table.

    Values are indexed from 0 by falling frequency, ties by value; null takes
    the next index. This is the order ``StringIndexer`` uses with
    ``frequencyDesc`` and ``handleInvalid='keep'``.
    """
    df = clean_df
    if "postcode_area" in cols and "postcode_area" not in df.columns:
        df = df.withColumn("postcode_area", prefix("postcode", 2))
    df = C.fill_unknown(df, [c for c in presets.UNKNOWN_FILLED if c in cols])
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    # Ranks the aggregated values of each column only.
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    non_null = counts.filter(F.col("value").isNotNull()).withColumn("index", F.row_number().over(w) - 1)
    sizes = non_null.groupBy("column_name").agg(F.count(F.lit(1)).alias("__k"))
    nulls = counts.filter(F.col("value").isNull()).join(sizes, "column_name", "left").select(
        "column_name", "value", "frequency", F.coalesce(F.col("__k"), F.lit(0)).alias("index"))
    return non_null.unionByName(nulls).select("column_name", "value", "frequency",
                                              F.col("index").cast("int").alias("index"))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-to-index maps for one-hot encoding, fitted on every clean sale."""
    return category_index_table(clean(spark, data_dir))


def valid_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.time_split(C.filter_valid_prices(clean(spark, data_dir)))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid sale labelled history, test or future by its year."""
    return valid_years(spark, data_dir).select("transaction_id", "year", "split")


def history_split(df: DataFrame) -> DataFrame:
    """History rows of a time-split table with their keyed train/validation split."""
    return S.keyed_split(df.filter(F.col("split") == F.lit("history")).drop("split"))


def random_split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """History sales split 80/20 into train and validation by keyed hash."""
    return history_split(valid_years(spark, data_dir)).select("transaction_id", "bucket", "split")


def sample_rows_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed 10% tuning sample of the training rows."""
    train = history_split(valid_years(spark, data_dir)).filter(F.col("split") == F.lit("train"))
    kept = S.keyed_sample(train.drop("bucket"), presets.TUNING_FRACTION, salt=presets.TUNING_SAMPLE_SALT)
    return kept.select("transaction_id", "bucket")


#: Group-mean predictors and the columns whose history mean each predicts.
BASELINES = {"district_mean": ["district"], "type_county_mean": ["property_type", "county"]}


def baseline_scored(clean_df: DataFrame, models: Sequence[str] = tuple(BASELINES)) -> DataFrame:
    """Group-mean predictors fitted on history, applied to the later years.

    'district_mean' predicts the history mean of the row's district,
    'type_county_mean' that of its (type, county); with no match, or a null
    key, the overall history mean. The result has the predictions layout.
    """
    valid = C.filter_valid_prices(clean_df).select(
        "transaction_id", "property_type", "district", "county",
        prefix("postcode", 2).alias("postcode_area"), "year",
        F.col("price").cast("double").alias("label"),
    )
    history = valid.filter(F.col("year") <= F.lit(presets.TRAIN_TO))
    later = valid.filter(F.col("year") >= F.lit(presets.TEST_YEAR)).withColumn(
        "split", S.split_label(F.col("year")))
    cols = ["transaction_id", "split", "year", "property_type", "postcode_area", "label"]
    scored = None
    for model in models:
        keys = BASELINES[model]
        means = G.materialize(history.groupBy(*keys).agg(
            F.avg("label").alias("__m"), F.sum("label").alias("__sum"), F.count(F.lit(1)).alias("__n")))
        overall = means.select(F.try_divide(F.sum("__sum"), F.sum("__n"))).scalar()
        side, _ = G.bounded_broadcast(means.select(*keys, "__m"))
        part = later.join(side, keys, "left").select(
            F.lit(model).alias("model"), *cols, F.coalesce(F.col("__m"), overall).alias("prediction"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact scored table from two group-mean predictors, without training a model."""
    return baseline_scored(clean(spark, data_dir))


def holdout_error_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which property types a district-mean model gets most wrong in the held-out year."""
    s = baseline_scored(clean(spark, data_dir), ["district_mean"]).filter(F.col("split") == F.lit("test"))
    err = F.abs(F.col("label") - F.col("prediction"))
    return s.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(err).alias("avg_error"),
        F.avg(F.try_divide(err, F.col("label")) * F.lit(100.0)).alias("avg_pct_error"),
        F.avg("label").alias("avg_actual_price"),
        F.avg("prediction").alias("avg_predicted_price"),
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows overall, after the price filter and per time split."""
    return PR.row_counts(clean(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every clean column, also written as a CSV report."""
    out = PR.null_profile(clean(spark, data_dir)).cache()
    export_report(out, f"{run_folder(spark, 'null_profile')}/null_profile.csv")
    return out


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null percentage of every clean column for each year slice."""
    return PR.null_profile_by(clean(spark, data_dir), "year")


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and approximate quartiles of price."""
    return PR.price_summary(clean(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and sample deviation of price."""
    return PR.price_stats(clean(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked frequencies of property type, build status and tenure."""
    return PR.category_counts(clean(spark, data_dir))


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per year of sale."""
    return PR.yearly_counts(clean(spark, data_dir))


def volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and total value by year and property type."""
    return PR.volume_by_year(clean(spark, data_dir))


def clean_extract(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` clean rows of a total order, written as one CSV file."""
    order = [F.asc("transaction_id"), F.asc("record_status"), F.asc_nulls_first("price")]
    rest = [c for c in presets.CLEAN_COLUMNS if c not in ("transaction_id", "record_status", "price")]
    order += [F.asc_nulls_first(c) for c in rest]
    out = S.head_rows(clean(spark, data_dir), n, order).cache()
    export_report(out, f"{run_folder(spark, 'clean_extract')}/clean_extract.csv")
    return out
