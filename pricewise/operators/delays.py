"""How many sales are still to be registered, from how late earlier ones came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registration_delay(sales: DataFrame, latest, first_year: int = 2019) -> DataFrame:
    """sale_month, age, registered, expected and outstanding of every month with sales.

    ``sales`` are dated and have published_at; ``latest`` is the feed's last published_at. The months form a triangle: the older one is,
    the more delays have been seen in full. From all months that have been seen so far, each delay's growth tells by how much
    registered sales still rise. The triangle has a row for each pair of months at most, whatever number of sales it counts.
    """
    month_of = lambda c: F.trunc(c, "month")
    between = lambda a, b: F.months_between(b, a).cast("int")
    now = F.lit(latest).cast("timestamp").cast("date")
    counts = (sales.select(month_of("date_of_transfer").alias("sale_month"), month_of(F.col("published_at").cast("date")).alias("published"))
              .filter((F.year("sale_month") >= first_year) & (F.col("sale_month") <= F.col("published")))
              .groupBy("sale_month", between(F.col("sale_month"), F.col("published")).alias("delay")).agg(F.count("*").alias("n")))
    months = counts.groupBy("sale_month").agg(
        F.sum("n").alias("registered"), F.map_from_entries(F.collect_list(F.struct("delay", "n"))).alias("by_delay")).withColumn(
        "age", between(F.col("sale_month"), month_of(now))).cache()
    upto = lambda d: F.aggregate(F.map_values(F.map_filter("by_delay", lambda k, _: k <= d)), F.lit(0).cast("bigint"), lambda a, x: a + x)
    growth = (months.filter("age > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("d"))
              .groupBy("d").agg(F.try_divide(F.sum(upto(F.col("d") + 1)), F.sum(upto(F.col("d")))).alias("growth")))
    all_growth = growth.agg(F.array_sort(F.collect_list(F.struct("d", "growth")))["growth"].alias("growths"))
    factor = F.aggregate(F.slice("growths", F.col("age") + 1, F.greatest(F.size("growths") - F.col("age"), F.lit(0))), F.lit(1.0), lambda a, x: a * x)
    expected = F.col("registered") * factor
    return months.crossJoin(F.broadcast(all_growth)).select(
        "sale_month", "age", "registered", expected.alias("expected"), (expected - F.col("registered")).alias("outstanding"))
