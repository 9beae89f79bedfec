"""Constants of the property price-paid domain.

Everything a caller may want to change is a default argument elsewhere; this
module only names the values once: the raw record layout, the feature lists,
the reporting bands and the model settings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a price-paid record, in file order.
RAW_COLUMNS = (
    "transaction_id",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "old_new",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category",
    "record_status",
)

# Typed layout of a landed record: price is a whole number, the rest is text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c == "price" else T.StringType(), True)
        for c in RAW_COLUMNS
    ]
)

# Layout used while reading CSV text: the same 16 fields, all as text, so the
# price rule is applied by us and not by the JVM integer parser.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Coded columns whose surrounding spaces are noise.
TRIMMED_COLUMNS = ("postcode", "property_type", "old_new", "duration")

# Accepted sale-date layouts, tried in order.
DATE_FORMATS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd")

CLEAN_COLUMNS = RAW_COLUMNS + ("year", "month")

# A price is a usable label strictly inside these bounds.
PRICE_LOW = 0
PRICE_HIGH = 10_000_000

# Day offsets count from this date.
ORIGIN_DATE = "2019-01-01"

# Years up to TRAIN_TO are history, TEST_YEAR is the held-out year, later is future.
TRAIN_TO = 2022
TEST_YEAR = 2023

# Absolute-error categories: Low below 50,000, Medium below 100,000, else High.
ERROR_CUTS = (50_000, 100_000)
ERROR_LABELS = ("Low", "Medium", "High")

# Price bands of the actual price; lower bounds inclusive.
PRICE_CUTS = (200_000, 400_000, 600_000, 1_000_000)
PRICE_BANDS = ("<200k", "200k-400k", "400k-600k", "600k-1M", ">1M")

# Keyed-hash salts: each sampling decision uses its own so they are independent.
SPLIT_SALT = "42:"
TUNING_SAMPLE_SALT = "43:"
EXTRACT_SALT = "44:"
CURVE_SALT = "45:"
FOLD_SALT = "46:"
BUCKETS = 10_000

# Model names, in the order used to break ties between equally good models.
MODEL_ORDER = ("Linear Regression", "Decision Tree", "Random Forest", "GBT", "Tuned RF")

# Hyperparameters of the four regressors and the tuned forest.
LINEAR_PARAMS = dict(maxIter=100, regParam=0.1, elasticNetParam=0.5)
TREE_PARAMS = dict(maxDepth=10, maxBins=32, minInstancesPerNode=100, seed=42)
FOREST_PARAMS = dict(
    numTrees=50, maxDepth=10, maxBins=32, minInstancesPerNode=100, subsamplingRate=0.8, seed=42
)
GBT_PARAMS = dict(
    maxIter=30, maxDepth=8, maxBins=32, stepSize=0.1, subsamplingRate=0.8, seed=42,
    lossType="squared",
)
# Forest of the one-step script: no leaf minimum and no row subsampling.
SCRIPT_FOREST_PARAMS = dict(numTrees=50, maxDepth=10, seed=42)

# Execution settings of the tree learners: larger histogram batches mean fewer
# passes per tree level, and cached node ids avoid re-walking deep trees. The
# fitted trees are the same as with the defaults.
# Node-id caching checkpoints every 10 iterations, which pays off for one large
# fit but not for the many small fits of a grid search.
TREE_EXECUTION = dict(maxMemoryInMB=1024, cacheNodeIds=True)
GBT_EXECUTION = dict(maxMemoryInMB=1024)
TUNING_EXECUTION = dict(maxMemoryInMB=1024)

# Tuning grid: trees x depth x minimum rows per leaf, 3 folds on a 10% sample.
TUNING_GRID = dict(numTrees=(30, 50, 70), maxDepth=(8, 10, 12), minInstancesPerNode=(50, 100))
TUNING_FOLDS = 3
TUNING_FRACTION = 0.1
# All fits of the search run at once: one for each fold and number of leaf rows.
TUNING_PARALLELISM = 6

# Nested sample fractions of the training-size sweep.
CURVE_FRACTIONS = (0.1, 0.2, 0.5, 1.0)

# Feature layouts. "full" follows the notebooks (three ratio slots leak the
# label), "basic" the one-step script, "safe" drops the ratios.
CALENDAR_SLOTS = ("year", "month", "quarter", "day_of_week", "is_weekend", "days_since_2019")
LOCATION_SLOTS = ("has_locality", "has_street")
GROUP_SLOTS = (
    "area_avg_price",
    "area_transaction_count",
    "area_price_stddev",
    "district_avg_price",
    "district_transaction_count",
    "property_year_avg_price",
)
RATIO_SLOTS = ("price_vs_area_avg", "price_vs_district_avg", "price_vs_property_avg")

FULL_NUMERIC = CALENDAR_SLOTS + LOCATION_SLOTS + GROUP_SLOTS + RATIO_SLOTS
FULL_CATEGORIES = ("property_type", "old_new", "duration", "postcode_area", "county")

BASIC_NUMERIC = ("year", "month", "quarter", "day_of_week", "days_since_2019")
BASIC_CATEGORIES = ("property_type", "old_new", "duration")

SAFE_NUMERIC = CALENDAR_SLOTS + LOCATION_SLOTS + GROUP_SLOTS
SAFE_CATEGORIES = FULL_CATEGORIES

# Columns whose nulls become this text before encoding.
UNKNOWN = "UNKNOWN"
UNKNOWN_FILLED = ("locality", "street", "county")

# Stats tables joined back to every sale are broadcast only below this size.
MAX_BROADCAST_ROWS = 2_000_000
