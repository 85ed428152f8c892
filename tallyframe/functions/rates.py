"""Rates that tolerate missing or zero denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double; NULL when either is NULL or the
    denominator is 0 (never raises under ANSI mode)."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def per_million(value: Column | str, population: Column | str) -> Column:
    """``value / population * 1,000,000``, in that order; NULL when the
    population is missing or zero."""
    return ratio(value, population) * F.lit(1_000_000.0)
