"""Sales at an unusual price for their kind and district."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many days before a sale its peers may have been sold.
DAYS = 365


def unusual_sales(new: DataFrame, known: DataFrame, at_least: int = 5, factor: float = 3.0) -> DataFrame:
    """Sales of ``new`` priced above ``factor`` times the median of their peers, or below the median over ``factor``.

    Peers are the sales of ``known`` of the same property type and district,
    sold 1 to 365 days earlier and published before the new one; a null
    ``published_at`` in ``known`` is before any. A sale with fewer than
    ``at_least`` peers is never unusual, nor one without a type or district.
    Both tables hold clean, dated sales with valid prices.

    Medians are found once for each type, district and day that has new sales.
    A task holds the prices of one type and district over two spans of 365
    days, in order of sale, so a day's peers are a slice of them and sales are never paired with each other.
    """
    place, day = ["property_type", "district"], F.unix_date("date_of_transfer")
    asked = [*place, "date_of_transfer", "published_at"]
    month = F.unix_micros("published_at")
    days = new.select(*asked, day.alias("day"), month.alias("month")).distinct().withColumn("span", F.floor(F.col("day") / DAYS))
    span = F.floor(day / DAYS)
    sold = (known.select(*place, day.alias("sold"), F.col("price").cast("double").alias("price"), month.alias("month"),
                         F.explode(F.array(span, span + 1)).alias("span"))
            .join(days.select(*place, "span").distinct(), [*place, "span"], "left_semi")
            .withColumnsRenamed({"property_type": "sold_type", "district": "sold_district", "span": "sold_span"}))

    def medians(asked_days: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(peers["sold"].to_numpy())
        # Sales without a month were known before any.
        when, prices, known_at = (peers[c].to_numpy(dtype=float, na_value=-np.inf)[order] for c in ("sold", "price", "month"))
        days, months = asked_days["day"].to_numpy(), asked_days["month"].to_numpy()
        count, middle = np.zeros(len(days), dtype=np.int64), np.full(len(days), np.nan)
        for month in np.unique(months[~np.isnan(months.astype(float))]):
            earlier = known_at < month
            sold_on, paid = when[earlier], prices[earlier]
            for row in np.flatnonzero(months == month):
                i, j = np.searchsorted(sold_on, (days[row] - DAYS, days[row]))
                if j - i >= max(at_least, 1):
                    count[row], middle[row] = j - i, np.median(paid[i:j])
        return asked_days[asked].assign(peers=count, typical_price=middle)[count > 0]

    schema = "property_type string, district string, date_of_transfer date, published_at timestamp, peers bigint, typical_price double"
    typical = days.groupBy(*place, "span").cogroup(sold.groupBy("sold_type", "sold_district", "sold_span")).applyInPandas(medians, schema)
    off = (F.col("price") > F.col("typical_price") * factor) | (F.col("price") < F.col("typical_price") / factor)
    return new.join(typical, asked).filter(off).select(
        F.col("line_no").cast("bigint").alias("line_no"), "transaction_id", "published_at", "price", "peers", "typical_price")
