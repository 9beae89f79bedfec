"""Feature encoding: category indexes, one-hot blocks, assembly and scaling.

All fitted state lives in MLlib stages of one ``PipelineModel``: the indexers
collect only the distinct values of each category column to the driver, and
the scaler a per-slot deviation, both computed by distributed aggregations.
Slot names are built from the fitted stages, since scaling drops the vector
metadata.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import presets
from pricewise.functions.dates import calendar_columns
from pricewise.functions.hashing import keyed_bucket
from pricewise.functions.location import prefix, presence_flag
from pricewise.operators import clean as C
from pricewise.operators import groups as G
from pricewise.operators import splits as S


def index_categories(cols, handle_invalid: str = "keep") -> StringIndexer:
    """Categories to ``<col>_index`` by falling frequency, ties by value; null and unseen share index k."""
    return StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_index" for c in cols],
        handleInvalid=handle_invalid, stringOrderType="frequencyDesc",
    )


def one_hot(cols) -> OneHotEncoder:
    """Index to a k-slot indicator vector ``<col>_encoded``; the shared null/unseen index is all zeros."""
    return OneHotEncoder(inputCols=[f"{c}_index" for c in cols], outputCols=[f"{c}_encoded" for c in cols],
                         dropLast=True)


def assemble_features(numeric, categories, invalid: str = "skip", output: str = "features_unscaled") -> VectorAssembler:
    """Numeric columns, then the encoded blocks, as one vector; rows with null or NaN are skipped."""
    return VectorAssembler(inputCols=list(numeric) + [f"{c}_encoded" for c in categories], outputCol=output,
                           handleInvalid=invalid)


def scale_features(with_mean: bool = False, with_std: bool = True, input_col: str = "features_unscaled",
                   output: str = "features") -> StandardScaler:
    """Divide every slot by its sample deviation, without centring; a constant slot becomes 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=with_mean, withStd=with_std)


def feature_pipeline(numeric, categories, invalid: str = "skip") -> Pipeline:
    return Pipeline(stages=[
        index_categories(categories), one_hot(categories),
        assemble_features(numeric, categories, invalid), scale_features(),
    ])


SLOT_SCHEMA = T.StructType([
    T.StructField("slot", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("source_column", T.StringType()),
])


def slot_names(model: PipelineModel, numeric, categories) -> list[tuple[int, str, str]]:
    """(slot, feature, source column) of every slot of the fitted layout."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    out = [(i, c, c) for i, c in enumerate(numeric)]
    for col, labels in zip(categories, indexer.labelsArray):
        for value in labels:
            out.append((len(out), f"{col}={value}", col))
    return out


def slot_table(spark: SparkSession, model: PipelineModel, numeric, categories) -> DataFrame:
    return spark.createDataFrame(slot_names(model, numeric, categories), SLOT_SCHEMA)


@dataclass
class FeatureSet:
    """A built feature table with what produced it."""

    table: DataFrame          # one row per sale: key, label, vector ``features`` and segment columns
    model: PipelineModel      # fitted indexers and scaler
    numeric: tuple
    categories: tuple
    group_stats: DataFrame | None = None
    cached: tuple = ()

    def release(self) -> None:
        """Unpersist the intermediate frames kept for the fit and the first write."""
        for df in self.cached:
            df.unpersist()

    def slots(self, spark: SparkSession) -> DataFrame:
        return slot_table(spark, self.model, self.numeric, self.categories)

    def as_arrays(self, cols=("transaction_id", "label", "features", "year", "property_type", "postcode_area")):
        return self.table.select(*[vector_to_array("features").alias("features") if c == "features" else c
                                   for c in cols])


_KEEP = ("transaction_id", "price", "year", "property_type", "postcode_area")


def _narrow(df: DataFrame, numeric, categories, extra=()) -> DataFrame:
    """Only the columns the pipeline and the feature table read, before persisting."""
    cols = []
    for c in (*_KEEP, *extra, *numeric, *categories):
        if c in df.columns and c not in cols:
            cols.append(c)
    return df.select(*cols)


def with_calendar_and_location(df: DataFrame) -> DataFrame:
    """Calendar parts, postcode prefixes and presence flags (flags before any fill)."""
    cal = calendar_columns("date_of_transfer")
    return df.withColumns({
        "quarter": cal["quarter"], "day_of_week": cal["day_of_week"],
        "days_since_2019": cal["days_since_2019"], "is_weekend": cal["is_weekend"],
        "postcode_area": prefix("postcode", 2), "postcode_district": prefix("postcode", 4),
        "has_locality": presence_flag("locality"), "has_street": presence_flag("street"),
    })


def features_full(clean_df: DataFrame) -> FeatureSet:
    """The notebook layout: 17 numeric slots (three leak the label) and five one-hot blocks.

    Group statistics and indexers are fitted on every clean row, the scaler
    on rows with a date; the table keeps rows with a valid price.
    """
    df = with_calendar_and_location(clean_df)
    df = G.add_group_features(df)
    # The indexers, the scaler and the table write each pass over these rows:
    # keep them, narrowed to what those passes read, instead of re-reading and
    # re-joining three times.
    df = _narrow(C.fill_unknown(df), presets.FULL_NUMERIC, presets.FULL_CATEGORIES).persist(
        StorageLevel.MEMORY_AND_DISK)
    pipe = feature_pipeline(presets.FULL_NUMERIC, presets.FULL_CATEGORIES, invalid="skip")
    model = pipe.fit(df)
    out = C.filter_valid_prices(model.transform(df)).select(
        "transaction_id", F.col("price").alias("label"), "features", "year", "property_type", "postcode_area")
    return FeatureSet(out, model, presets.FULL_NUMERIC, presets.FULL_CATEGORIES, cached=(df,))


def features_basic(raw: DataFrame) -> FeatureSet:
    """The one-step script layout: five calendar slots and three untrimmed one-hot blocks.

    Fitting rows are those with a parsed date, before the price filter; the
    table keeps fitting rows with a valid price.
    """
    if isinstance(raw.schema["date_of_transfer"].dataType, T.StringType):
        raw = C.date_columns(raw)
    elif "year" not in raw.columns:
        raw = raw.withColumns({"year": F.year("date_of_transfer"), "month": F.month("date_of_transfer")})
    df = raw.filter(F.col("date_of_transfer").isNotNull())
    cal = calendar_columns("date_of_transfer")
    df = df.withColumns({c: cal[c] for c in ("quarter", "day_of_week", "days_since_2019")})
    df = _narrow(df, presets.BASIC_NUMERIC, presets.BASIC_CATEGORIES).persist(StorageLevel.MEMORY_AND_DISK)
    pipe = feature_pipeline(presets.BASIC_NUMERIC, presets.BASIC_CATEGORIES, invalid="error")
    model = pipe.fit(df)
    out = C.filter_valid_prices(model.transform(df)).select(
        "transaction_id", F.col("price").alias("label"), "features", "year", "property_type")
    return FeatureSet(out, model, presets.BASIC_NUMERIC, presets.BASIC_CATEGORIES, cached=(df,))


#: The groups whose price statistics become features, by feature prefix. The last two only fill gaps.
STATISTIC_KEYS = {
    "area_": ("postcode_area",), "district_": ("district",), "property_year_": ("property_type", "year"),
    "type_": ("property_type",), "all_": (),
}
_ALL_KEYS = ("postcode_area", "district", "property_type", "year")
#: The fold of rows that no statistic was computed from.
NO_FOLD = -1


def price_sums(train: DataFrame, *by: str) -> DataFrame:
    """Counts, sums and squares of price for every group in ``STATISTIC_KEYS``, by ``fold`` and the columns ``by``.

    One aggregate over grouping sets, written once: statistics of any folds, or of any values of ``by``, are sums of its rows.
    """
    columns = [*_ALL_KEYS, "fold", *by]
    price = F.col("price").cast("double")
    parts = train.groupingSets([[*keys, "fold", *by] for keys in STATISTIC_KEYS.values()], *columns).agg(
        F.grouping_id().alias("__id"), F.count(price).alias("n"), F.sum(price).alias("s"), F.sum(price * price).alias("q"))
    # grouping_id() has a bit for each column, the last one lowest, that is set where the column is not grouped.
    ids = {sum(1 << i for i, c in enumerate(reversed(columns)) if c not in (*keys, "fold", *by)): prefix_name
           for prefix_name, keys in STATISTIC_KEYS.items()}
    named = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])[F.col("__id").cast("int")]
    return G.materialize(parts.withColumn("grouping", named).drop("__id"))


def statistics_of(sums: DataFrame, folds: int) -> DataFrame:
    """Price statistics from :func:`price_sums`, to be saved with a model.

    Rows of fold f hold the statistics of the other folds, for training rows of fold f, and rows of
    ``NO_FOLD`` those of all folds. Counts of the former are scaled up, so both kinds compare.
    """
    columns = [*_ALL_KEYS, "fold"]
    parts = sums.groupBy("grouping", *columns).agg(*[F.sum(c).alias(c) for c in ("n", "s", "q")])
    group = Window.partitionBy("grouping", *_ALL_KEYS)
    others = parts.select("grouping", *columns, *[(F.sum(c).over(group) - F.col(c)).alias(c) for c in ("n", "s", "q")],
                          F.lit(folds / (folds - 1)).alias("scale"))
    whole = parts.groupBy("grouping", *_ALL_KEYS).agg(*[F.sum(c).alias(c) for c in ("n", "s", "q")]).withColumns(
        {"fold": F.lit(NO_FOLD), "scale": F.lit(1.0)})
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    return others.unionByName(whole).filter(n > 0).select(
        "grouping", *columns, (s / n).alias("avg_price"), (n * F.col("scale")).alias("transaction_count"),
        F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), (q - s * s / n) / (n - 1)))).alias("price_stddev"))


def with_price_statistics(df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Attach saved price statistics to sales that have a ``fold``.

    A type and year without training rows takes the type's mean, then the mean of
    all; any other missing statistic is 0. ``statistics`` is a written or checkpointed table.
    """
    small = statistics.count() <= presets.MAX_BROADCAST_ROWS
    values = ("avg_price", "transaction_count", "price_stddev")
    for name, keys in STATISTIC_KEYS.items():
        side = statistics.filter(F.col("grouping") == F.lit(name)).select(
            *keys, "fold", *[F.col(v).alias(name + v) for v in values])
        df = df.join(F.broadcast(side) if small else side, [*keys, "fold"], "left")
    df = df.withColumn("property_year_avg_price", F.coalesce("property_year_avg_price", "type_avg_price", "all_avg_price"))
    return df.fillna({c: 0 for c in presets.GROUP_SLOTS})


#: Training rows are dealt into so many folds by a keyed hash, for statistics that leave a row's own fold out.
FOLDS, FOLD_SALT = 5, "47:"


def labelled_sales(clean_df: DataFrame) -> DataFrame:
    """Valid sales with a date, with the calendar and location columns of the leak-free layout and their training ``fold``."""
    return with_calendar_and_location(C.filter_valid_prices(clean_df).filter(F.col("date_of_transfer").isNotNull())).withColumn(
        "fold", keyed_bucket("transaction_id", FOLD_SALT, FOLDS))


def leak_free_columns(clean_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The columns behind the leak-free layout, and the price statistics they came from.

    Rows are valid sales with a date, split by time and, for history, by the
    keyed 80/20 hash. Statistics come from training rows: a training row sees those of the
    other folds only, fallbacks included, every other row those of all.
    """
    df = S.time_split(labelled_sales(clean_df))
    df = df.withColumn("split", F.when(
        F.col("split") == F.lit("history"),
        F.when(keyed_bucket("transaction_id", presets.SPLIT_SALT) < F.lit(8000), F.lit("train"))
        .otherwise(F.lit("validation"))).otherwise(F.col("split")))
    statistics = G.materialize(statistics_of(price_sums(df.filter(F.col("split") == F.lit("train"))), FOLDS))
    return with_split_statistics(df, statistics), statistics


def with_split_statistics(df: DataFrame, statistics: DataFrame) -> DataFrame:
    """:func:`with_price_statistics` for rows with a ``split``: only those in 'train' have their own fold left out."""
    return with_price_statistics(df.withColumn(
        "fold", F.when(F.col("split") == F.lit("train"), F.col("fold")).otherwise(F.lit(NO_FOLD))), statistics)


def encode_leak_free(df: DataFrame, statistics: DataFrame) -> FeatureSet:
    """The leak-free layout of sales that have their price statistics; indexes and scale are fitted on those in 'train'."""
    out = _narrow(C.fill_unknown(df), presets.SAFE_NUMERIC, presets.SAFE_CATEGORIES, extra=("split",)).persist(
        StorageLevel.MEMORY_AND_DISK)
    pipe = feature_pipeline(presets.SAFE_NUMERIC, presets.SAFE_CATEGORIES, invalid="skip")
    model = pipe.fit(out.filter(F.col("split") == F.lit("train")))
    table = model.transform(out).select(
        "transaction_id", F.col("price").alias("label"), "features", "year", "split", "property_type",
        "postcode_area")
    return FeatureSet(table, model, presets.SAFE_NUMERIC, presets.SAFE_CATEGORIES, statistics, cached=(out,))


def features_safe(clean_df: DataFrame) -> FeatureSet:
    """Leak-free layout: no label ratios, everything fitted on training rows only and applied to every row."""
    return encode_leak_free(*leak_free_columns(clean_df))


def features_before(sales: DataFrame, sums: DataFrame, year: int) -> FeatureSet:
    """The leak-free layout as it could have been at the start of ``year``: trained on earlier years, with that year as 'test'.

    ``sales`` come from :func:`labelled_sales` and ``sums`` from their :func:`price_sums` by ``sold``, the year of sale.
    """
    statistics = G.materialize(statistics_of(sums.filter(F.col("sold") < year), FOLDS))
    split = F.when(F.col("year") < year, F.lit("train")).otherwise(F.lit("test"))
    return encode_leak_free(with_split_statistics(sales.filter(F.col("year") <= year).withColumn("split", split), statistics), statistics)


def encode_new_sales(clean_df: DataFrame, statistics: DataFrame, encoding: PipelineModel) -> DataFrame:
    """Clean, dated sales that no fit has seen, with ``features`` from the saved statistics and encoding.

    A sale's price is not read, and no sale affects another's features.
    """
    df = with_calendar_and_location(clean_df).withColumn("fold", F.lit(NO_FOLD))
    return encoding.transform(C.fill_unknown(with_price_statistics(df, statistics)))
