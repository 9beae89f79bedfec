"""How far the inputs of a model have moved from the data it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.functions.errors import price_range
from pricewise.functions.location import prefix
from pricewise.operators.clean import filter_valid_prices

INPUTS = ("property_type", "old_new", "duration", "county", "postcode_area", "price_range")


def input_drift(clean: DataFrame, inputs=INPUTS, train_to: int = presets.TRAIN_TO) -> DataFrame:
    """input, month, sales, drift and new_share for every month after ``train_to``.

    drift is the Jensen-Shannon divergence, in bits, between the shares of an input's values in the month and
    in the training years: 0 for equal shares, 1 where no value is in both. new_share is the share of sales with a
    value that no training row has. Null is a value. Both sides are counted in one pass; only counts are joined.
    """
    sales = filter_valid_prices(clean).filter(F.col("date_of_transfer").isNotNull()).withColumns(
        {"postcode_area": prefix("postcode", 2), "price_range": price_range(F.col("price"))})
    month = F.when(F.col("year") > train_to, F.trunc("date_of_transfer", "month"))
    counts = (sales.select(month.alias("month"), F.inline(F.array(*(F.struct(F.lit(c).alias("input"), F.col(c).alias("value")) for c in inputs))))
              .groupBy("input", "month", "value").agg(F.count("*").alias("n")))
    trained = counts.filter("month is null").select(F.col("input").alias("_input"), F.col("value").alias("_value"), F.col("n").alias("_n"))
    totals = trained.groupBy("_input").agg(F.sum("_n").alias("_total")).withColumnRenamed("_input", "_of")
    later = counts.filter("month is not null")
    months = later.groupBy("input", "month").agg(F.sum("n").alias("sales"))
    compared = (later.join(months, ["input", "month"])
                .join(trained, (F.col("input") == F.col("_input")) & F.col("value").eqNullSafe(F.col("_value")), "left")
                .join(totals, F.col("input") == F.col("_of"), "left"))
    p, q = F.col("n") / F.col("sales"), F.coalesce(F.col("_n") / F.col("_total"), F.lit(0.0))
    middle = (p + q) / 2
    part = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    # A value that only training rows have adds half its share; those shares are what the month's values leave.
    found = compared.groupBy("input", "month").agg(
        F.first("sales").alias("sales"), F.sum(part(p) + part(q)).alias("both"), F.sum(q).alias("met"), F.first("_total").alias("_total"),
        (F.sum(F.when(F.col("_n").isNull(), F.col("n")).otherwise(0)) / F.first("sales")).alias("new_share"))
    drift = F.when(F.col("_total").isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("both") + 1 - F.col("met")) / 2)))
    return found.select("input", "month", "sales", drift.alias("drift"), "new_share")
