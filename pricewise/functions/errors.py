"""Prediction errors, error categories and price bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise import presets


def residual(label: Column, prediction: Column) -> Column:
    return label.cast("double") - prediction.cast("double")


def percentage_error(abs_error: Column, label: Column) -> Column:
    """abs_error / label * 100; null when the label is 0 or null."""
    return F.try_divide(abs_error, label.cast("double")) * F.lit(100.0)


def banded(value: Column, cuts, labels) -> Column:
    """Label of the band holding ``value``: band i is [cuts[i-1], cuts[i]).

    Below the first cut gives ``labels[0]``, at or above the last gives the
    last label, and null gives null.
    """
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for cut, label in zip(cuts, labels):
        expr = expr.when(value < F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def error_category(abs_error: Column, cuts=presets.ERROR_CUTS, labels=presets.ERROR_LABELS) -> Column:
    return banded(abs_error, cuts, labels)


def price_range(label: Column, cuts=presets.PRICE_CUTS, labels=presets.PRICE_BANDS) -> Column:
    return banded(label, cuts, labels)


def band_order(band: Column, labels=presets.PRICE_BANDS) -> Column:
    """Position of a band label from 1, so reports sort by band, not text."""
    expr = F.when(band.isNull(), F.lit(None).cast("int"))
    for i, label in enumerate(labels, start=1):
        expr = expr.when(band == F.lit(label), F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def relative_to(value: Column, mean: Column) -> Column:
    """(value - mean) / mean; null when either is null or the mean is 0."""
    return F.try_divide(value.cast("double") - mean, mean)
