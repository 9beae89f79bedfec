"""Data-quality and distribution reports over the clean table.

Each report is a single aggregate pass; several measures of one report share
that pass instead of running one job per measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.operators.clean import valid_price


def row_counts(clean: DataFrame, year_col: str = "year", train_to=presets.TRAIN_TO, test_year=presets.TEST_YEAR) -> DataFrame:
    """Rows overall, with a valid price, and of those per time split."""
    valid = valid_price()
    y = F.col(year_col)
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(valid & (y <= train_to)).alias("history_rows"),
        F.count_if(valid & (y == test_year)).alias("test_rows"),
        F.count_if(valid & (y > test_year)).alias("future_rows"),
        F.count_if(valid & y.isNull()).alias("null_year_rows"),
    )


def _null_aggs(cols):
    return [F.count_if(F.col(c).isNull()).alias(f"__nc{i}") for i, c in enumerate(cols)] + [
        F.count(F.lit(1)).alias("__total")]


def _unpivot_nulls(wide: DataFrame, cols, by=()) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__nc{i}").alias("null_count")) for i, c in enumerate(cols)
    ])
    long = wide.select(*by, "__total", F.inline(pairs))
    return long.select(
        *by,
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.bround(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("__total")), 2).alias("null_pct"),
        F.col("__total").cast("bigint").alias("total_rows"),
    )


def null_profile(df: DataFrame, cols=None) -> DataFrame:
    """Null count and percentage (two decimals, half to even) of every column."""
    cols = list(cols or df.columns)
    return _unpivot_nulls(df.agg(*_null_aggs(cols)), cols)


def null_profile_by(df: DataFrame, by: str = "year", cols=None) -> DataFrame:
    """:func:`null_profile` for each value of ``by``, a null value forming its slice."""
    cols = list(cols or df.columns)
    wide = df.groupBy(F.col(by).alias("__slice")).agg(*_null_aggs(cols)).withColumnRenamed("__slice", by)
    return _unpivot_nulls(wide, cols, by=[by])


def price_summary(clean: DataFrame, col: str = "price", accuracy: int = 10_000, exact: bool = False) -> DataFrame:
    """Count, mean, deviation, extremes and approximate quartiles of non-null prices.

    Quartiles are observed values from Spark's streaming quantile sketch, with a
    rank error of at most 1/``accuracy`` of the count. With ``exact`` they are
    the observed prices of rank ceil(q * count), found without sorting the column.
    """
    c = F.col(col)
    if exact:
        from pricewise.operators.quantiles import exact_quantiles

        base = clean.filter(c.isNotNull()).agg(
            F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
            F.min(c).alias("min"), F.max(c).alias("max"), F.lit(0).alias("__g"))
        qs = exact_quantiles(clean.withColumn("__g", F.lit(0)), col, ["__g"], [0.25, 0.5, 0.75],
                             ["p25", "p50", "p75"], interpolate=False)
        out = base.join(qs, "__g", "left")
        return out.select("count", "mean", "stddev", "min",
                          *[F.col(q).cast(clean.schema[col].dataType).alias(q) for q in ("p25", "p50", "p75")],
                          "max")
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    return clean.filter(c.isNotNull()).agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        q.alias("__q"),
        F.max(c).alias("max"),
    ).select(
        "count", "mean", "stddev", "min",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
        "max",
    )


def price_stats(clean: DataFrame, col: str = "price") -> DataFrame:
    """Minimum, maximum, mean and sample deviation of the non-null prices."""
    c = F.col(col)
    return clean.agg(
        F.min(c).alias("min_price"),
        F.max(c).alias("max_price"),
        F.avg(c).alias("mean_price"),
        F.stddev_samp(c).alias("stddev_price"),
    )


def category_counts(clean: DataFrame, cols=("property_type", "old_new", "duration")) -> DataFrame:
    """Frequency of every value of each column, ranked largest first, null last on ties."""
    long = clean.select(*cols).unpivot([], list(cols), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    # The window sorts only the aggregated values of each column, never the input rows.
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_last("value"))
    return counts.withColumn("rank", F.row_number().over(order))


def yearly_counts(clean: DataFrame, year_col: str = "year") -> DataFrame:
    return clean.groupBy(year_col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.asc_nulls_first(year_col))


def volume_by_year(clean: DataFrame) -> DataFrame:
    """Transactions and total value by year and property type."""
    return clean.groupBy("year", "property_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.col("price").cast("bigint")).alias("total_value"),
    )
