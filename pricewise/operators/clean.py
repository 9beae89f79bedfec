"""Typing and tidying of landed sales records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise import presets
from pricewise.functions.dates import parse_sale_date


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and inner spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" "))


def date_columns(df: DataFrame, date_col: str = "date_of_transfer", formats=presets.DATE_FORMATS) -> DataFrame:
    """Parse the sale date and add ``year`` and ``month`` (null with the date)."""
    df = df.withColumn(date_col, parse_sale_date(F.col(date_col), formats))
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def clean_columns(df: DataFrame, trim_cols=presets.TRIMMED_COLUMNS, casts: dict | None = None) -> DataFrame:
    """Trim the coded columns and apply ``casts`` ({column: type}) with ``try_cast``."""
    changes = {c: trim_spaces(c) for c in trim_cols}
    for c, t in (casts or {}).items():
        changes[c] = F.col(c).try_cast(t)
    return df.withColumns(changes)


def clean_transfers(raw: DataFrame, trim_cols=presets.TRIMMED_COLUMNS, formats=presets.DATE_FORMATS) -> DataFrame:
    """Raw records to clean ones: coded columns trimmed, date parsed, year and month added.

    One output row per input row; price and the other columns are copied
    unchanged, so invalid prices and repeats stay for the profiling reports.
    """
    df = clean_columns(raw, trim_cols)
    df = date_columns(df, "date_of_transfer", formats)
    return df.select(*presets.CLEAN_COLUMNS)


def filter_valid_prices(df: DataFrame, col: str = "price", low=presets.PRICE_LOW, high=presets.PRICE_HIGH) -> DataFrame:
    """Keep rows whose price lies strictly between ``low`` and ``high``; null fails."""
    c = F.col(col)
    return df.filter(c.isNotNull() & (c > F.lit(low)) & (c < F.lit(high)))


def valid_price(col: str = "price", low=presets.PRICE_LOW, high=presets.PRICE_HIGH) -> Column:
    c = F.col(col)
    return F.coalesce(c.isNotNull() & (c > F.lit(low)) & (c < F.lit(high)), F.lit(False))


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls per column: numbers with numbers, text with text."""
    return df.fillna(values)


def fill_unknown(df: DataFrame, cols=presets.UNKNOWN_FILLED, text: str = presets.UNKNOWN) -> DataFrame:
    return df.fillna({c: text for c in cols})


def model_frame(df: DataFrame, target: str = "price", keep=()) -> DataFrame:
    """Copy ``target`` to ``label`` and keep the feature vector and ``keep`` columns."""
    return df.select(*keep, F.col(target).alias("label"), "features")
