"""Group statistics of price and their join back to every sale.

The statistics tables are keyed by postcode area, district or (type, year):
their size grows with the number of distinct keys, not with the number of
sales. They are materialised once and broadcast only after their row count
has been checked; beyond the limit the join is left to a shuffle join, which
adaptive execution may still split for skewed keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.functions.errors import relative_to
from pricewise.functions.location import prefix
from pricewise.session import checkpoint_root


def group_stats(df: DataFrame, keys, value: str = "price", prefix_name: str = "", stats=("avg", "count", "stddev")) -> DataFrame:
    """Per group of ``keys``: mean and sample deviation of non-null ``value``, and all rows.

    A null key forms one group of its own, as in any ``groupBy``.
    """
    v = F.col(value)
    aggs = []
    if "avg" in stats:
        aggs.append(F.avg(v).alias(f"{prefix_name}avg_price"))
    if "count" in stats:
        aggs.append(F.count(F.lit(1)).alias(f"{prefix_name}transaction_count"))
    if "stddev" in stats:
        aggs.append(F.stddev_samp(v).alias(f"{prefix_name}price_stddev"))
    return df.groupBy(*keys).agg(*aggs)


def area_stats(clean: DataFrame, area_len: int = 2) -> DataFrame:
    df = clean.withColumn("postcode_area", prefix("postcode", area_len))
    return group_stats(df, ["postcode_area"], prefix_name="area_")


def district_stats(clean: DataFrame) -> DataFrame:
    return group_stats(clean, ["district"], prefix_name="district_", stats=("avg", "count"))


def type_year_stats(clean: DataFrame) -> DataFrame:
    return clean.groupBy("property_type", "year").agg(F.avg("price").alias("property_year_avg_price"))


def type_stats(clean: DataFrame) -> DataFrame:
    return clean.groupBy("property_type").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("count")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    A checkpoint writes its input in a second job; persisting first makes that
    job read the computed rows instead of recomputing them from the source.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def bounded_broadcast(stats: DataFrame, max_rows: int = presets.MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Hint a broadcast of ``stats`` only when its counted size is at most ``max_rows``.

    ``stats`` should already be materialised (checkpointed or read from a
    table) so that counting it does not re-run the aggregate behind it.
    """
    n = stats.count()
    if n <= max_rows:
        return F.broadcast(stats), True
    return stats, False


def enrich(df: DataFrame, stats: DataFrame, keys, max_broadcast_rows: int = presets.MAX_BROADCAST_ROWS) -> DataFrame:
    """Left many-to-one join of a statistics table; null keys match nothing."""
    side, _ = bounded_broadcast(stats, max_broadcast_rows)
    return df.join(side, list(keys), "left")


def enrich_area(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach :func:`area_stats` by postcode area; a null area matches nothing."""
    return enrich(df, stats, ["postcode_area"])


def enrich_district(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach :func:`district_stats` by district."""
    return enrich(df, stats, ["district"])


def enrich_type_year(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach :func:`type_year_stats` by (property type, year)."""
    return enrich(df, stats, ["property_type", "year"])


def all_group_stats(df: DataFrame) -> DataFrame:
    """Area, district and (type, year) statistics in one scan and one shuffle.

    Grouping sets expand each row once per key set before the partial
    aggregation, so the input is read once instead of three times.
    ``set_id`` tells the three key sets apart (null keys stay distinct from
    the rolled-up columns).
    """
    p = F.col("price")
    return (
        df.groupingSets(
            [["postcode_area"], ["district"], ["property_type", "year"]],
            "postcode_area", "district", "property_type", "year",
        )
        .agg(
            F.avg(p).alias("avg_price"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.stddev_samp(p).alias("price_stddev"),
            F.grouping_id().alias("set_id"),
        )
    )


# grouping_id bits follow the column order (postcode_area, district, property_type, year);
# a set bit means the column is rolled up.
_AREA_SET = 0b0111
_DISTRICT_SET = 0b1011
_TYPE_YEAR_SET = 0b1100


def split_group_stats(stats: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Separate the output of :func:`all_group_stats` into its three tables."""
    area = stats.filter(F.col("set_id") == _AREA_SET).select(
        "postcode_area",
        F.col("avg_price").alias("area_avg_price"),
        F.col("transaction_count").alias("area_transaction_count"),
        F.col("price_stddev").alias("area_price_stddev"),
    )
    district = stats.filter(F.col("set_id") == _DISTRICT_SET).select(
        "district",
        F.col("avg_price").alias("district_avg_price"),
        F.col("transaction_count").alias("district_transaction_count"),
    )
    type_year = stats.filter(F.col("set_id") == _TYPE_YEAR_SET).select(
        "property_type", "year", F.col("avg_price").alias("property_year_avg_price")
    )
    return area, district, type_year


GROUP_FILL = {c: 0 for c in presets.GROUP_SLOTS + presets.RATIO_SLOTS}


def add_group_features(df: DataFrame, stats_source: DataFrame | None = None, area_len: int = 2,
                       max_broadcast_rows: int = presets.MAX_BROADCAST_ROWS,
                       ratios: bool = True) -> DataFrame:
    """Attach area, district and type-year statistics and the price ratios to each row.

    ``stats_source`` is the table the statistics are fitted on (default: ``df``
    itself). Missing statistics and undefined ratios become 0, so a row with a
    null key gets 0 in every field of that group.
    """
    if "postcode_area" not in df.columns:
        df = df.withColumn("postcode_area", prefix("postcode", area_len))
    src = df if stats_source is None else stats_source
    if "postcode_area" not in src.columns:
        src = src.withColumn("postcode_area", prefix("postcode", area_len))
    # One scan of the source; the small result is checkpointed so the size
    # checks and the three joins reuse it instead of re-aggregating.
    stats = materialize(all_group_stats(src))
    area, district, type_year = split_group_stats(stats)
    out = enrich(df, area, ["postcode_area"], max_broadcast_rows)
    out = enrich(out, district, ["district"], max_broadcast_rows)
    out = enrich(out, type_year, ["property_type", "year"], max_broadcast_rows)
    if ratios:
        out = out.withColumns({
            "price_vs_area_avg": relative_to(F.col("price"), F.col("area_avg_price")),
            "price_vs_district_avg": relative_to(F.col("price"), F.col("district_avg_price")),
            "price_vs_property_avg": relative_to(F.col("price"), F.col("property_year_avg_price")),
        })
    fill = {c: 0 for c in GROUP_FILL if c in out.columns}
    return out.fillna(fill)
