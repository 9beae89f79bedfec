"""Sale-date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise import presets


def parse_sale_date(text: Column | str, formats=presets.DATE_FORMATS) -> Column:
    """Text to date; the whole text must match one of ``formats``.

    A leading space, another layout or an impossible day or time gives null.
    ``try_to_timestamp`` never raises, whatever the ANSI setting.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("date")


def day_of_week(date: Column) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(date)


def days_since(date: Column, origin: str = presets.ORIGIN_DATE) -> Column:
    """Signed whole days from ``origin`` to ``date``."""
    return F.datediff(date, F.lit(origin).cast("date"))


def weekend_flag(date: Column) -> Column:
    """1 on Saturday and Sunday, else 0; a null date gives 0."""
    return F.when(F.dayofweek(date).isin(1, 7), 1).otherwise(0)


def calendar_columns(date_col: str = "date_of_transfer", origin: str = presets.ORIGIN_DATE) -> dict:
    """The calendar features of a date column, by output name."""
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": day_of_week(d),
        "days_since_2019": days_since(d, origin),
        "is_weekend": weekend_flag(d),
    }
