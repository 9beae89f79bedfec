"""Market measures over current sales: a price index and comparable-sale valuations."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.location import prefix
from pricewise.operators.clean import filter_valid_prices


def price_index(sales: DataFrame, base_year: int = 2019) -> DataFrame:
    """A yearly price index of the country and of each county, 100 in ``base_year``.

    Comparing plain means would mistake a change in what was sold for a change
    in price. So prices are compared within groups of one district and property
    type, from a year to the next, and the groups' changes in mean log price are
    averaged with weights that favour groups with many sales in both years. The
    index is null from the first year that shares no group with the year before.

    ``sales`` are clean sales, one row each; nulls in county, district or type
    count as a value. Everything after the first aggregate works on group
    totals, so a county or type with a third of the sales is no hot spot.
    """
    sold = filter_valid_prices(sales).filter(F.col("year") >= F.lit(base_year))
    totals = [F.sum("n").alias("n"), F.sum("log_sum").alias("log_sum")]
    by_county = sold.groupBy("county", "district", "property_type", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("price")).alias("log_sum"))
    country = by_county.groupBy("district", "property_type", "year").agg(*totals)
    groups = by_county.withColumn("level", F.lit("county")).unionByName(
        country.withColumns({"level": F.lit("country"), "county": F.lit(None).cast("string")}))

    years = Window.partitionBy("level", "county", "district", "property_type").orderBy("year")
    before = F.lag("n").over(years).cast("double")
    change = F.col("log_sum") / F.col("n") - F.lag(F.col("log_sum") / F.col("n")).over(years)
    paired = groups.withColumns({
        "weight": F.when(F.lag("year").over(years) == F.col("year") - 1, F.col("n") * before / (F.col("n") + before)),
        "change": change,
    })
    areas = paired.groupBy("level", "county", "year").agg(
        F.sum("n").alias("sales"),
        F.try_divide(F.sum(F.col("weight") * F.col("change")), F.sum("weight")).alias("growth"))

    so_far = Window.partitionBy("level", "county").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    unbroken = F.count("growth").over(so_far) == F.col("year") - F.lit(base_year)
    index = F.lit(100.0) * F.exp(F.coalesce(F.sum("growth").over(so_far), F.lit(0.0)))
    return areas.select("level", "county", "year", "sales", F.when(unbroken, index).alias("price_index"))


def comparable_valuations(sales: DataFrame, from_year: int = 2023, k: int = 5) -> DataFrame:
    """Value each sale from ``from_year`` on by the median price of its ``k`` latest comparables.

    Comparables are sales of an earlier day with the same property type and
    postcode district, whose letters match in either case; within a day lower
    transaction ids come first. Sales without a type or district have none, and
    a null estimate. Neither a sale's own price nor a later one matters.

    Only the first ``k`` sales of a district's day can ever be used, and they lie
    in the ``k`` days with sales before the valued one. So a window over days, not
    over sales, finds them, and a busy district stays small.
    """
    district = F.translate(prefix("postcode", 4), ascii_lowercase, ascii_uppercase)
    dated = filter_valid_prices(sales).filter(F.col("date_of_transfer").isNotNull()).select(
        "transaction_id", "price", "year", F.col("date_of_transfer").alias("day"),
        F.nullif("property_type", F.lit("")).alias("kind"), F.nullif(district, F.lit("")).alias("place"))
    first = Window.partitionBy("kind", "place", "day").orderBy("transaction_id")
    days = (dated.dropna(subset=["kind", "place"])
            .withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= F.lit(k))
            .groupBy("kind", "place", "day")
            .agg(F.sort_array(F.collect_list(F.struct("nth", "price"))).alias("sold")))
    earlier = Window.partitionBy("kind", "place").orderBy("day").rowsBetween(-k, -1)
    latest = F.slice(F.flatten(F.reverse(F.collect_list("sold").over(earlier))), 1, k)
    found = days.select("kind", "place", "day", F.sort_array(latest["price"]).alias("prices"))

    n = F.coalesce(F.size("prices"), F.lit(0))
    middle = [F.get("prices", F.floor(i).cast("int")) for i in ((F.size("prices") - 1) / 2, F.size("prices") / 2)]
    return dated.filter(F.col("year") >= F.lit(from_year)).join(found, ["kind", "place", "day"], "left").select(
        "transaction_id", "price", F.greatest(n, F.lit(0)).alias("comparables"),
        F.when(n > 0, (middle[0].cast("double") + middle[1]) / 2).alias("estimate"))
