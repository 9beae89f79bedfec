"""Jobs that describe the market from the current sales of the price-paid file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import delays as D
from pricewise.operators import homes as H
from pricewise.operators import market as M
from pricewise.operators import price_levels as L
from pricewise.operators.clean import clean_transfers
from pricewise.operators.records import dedupe_transfers
from pricewise.plans.common import load
from pricewise.plans.modelling import new_sales


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row for every sale that still stands."""
    return clean_transfers(dedupe_transfers(load(spark, data_dir, "transfers")))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved since 2019, in the country and each county, for a like mix of sales."""
    return M.price_index(current_sales(spark, data_dir))


def comparable_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale from 2023 on beside the median price of the latest comparable sales before it."""
    return M.comparable_valuations(current_sales(spark, data_dir))


def property_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sales are of the same home, however its address was typed, and what it fetched the time before."""
    return H.property_histories(clean_transfers(dedupe_transfers(load(spark, data_dir, "home_sales"))))


def registration_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sales of each month are still to be registered."""
    feed = load(spark, data_dir, "transfer_updates")
    return D.registration_delay(new_sales(feed), feed.agg(F.max("published_at")).first()[0])


def local_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair price levels of every postcode area and district, those with few sales included."""
    return L.local_price_levels(current_sales(spark, data_dir))


def price_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each district's price level shifted, and by how much."""
    return L.price_turning_points(current_sales(spark, data_dir))
