"""Reshaping operators for wide one-column-per-day tables.

Day columns are found by name in the header (schema metadata, read on the
driver); the data itself never leaves the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_column_date


def day_columns(df: DataFrame) -> list[str]:
    """Names of the columns that name a real day, as ``d_yyyy_MM_dd`` or ``M/d/yy``, in
    header order. Raises ``ValueError`` where there is none, as a feed's layout changed."""
    found = [c for c in df.columns if day_column_date(c) is not None]
    if not found:
        raise ValueError(f"no column names a day: {df.columns[:8]}")
    return found


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _dates_of(days: Sequence[str]) -> F.Column:
    """A literal array of the dates the day columns name, in the same order."""
    # One SQL expression instead of one call per day keeps plan building fast
    # for tables with hundreds of day columns.
    return F.expr("array(" + ", ".join(f"DATE'{day_column_date(c)}'" for c in days) + ")")


def day_values(days: Sequence[str]) -> Column:
    """A row's values in the day columns ``days`` as one array."""
    return F.expr("array(" + ", ".join(f"CAST({_quoted(c)} AS BIGINT)" for c in days) + ")")


def _long_positions(df: DataFrame, ids: Sequence[str], values: Column, value: str) -> DataFrame:
    # One array of the row's day values exploded with positions: a single
    # generator over one array, which stays compact in generated code however
    # many day columns there are (a 700-way unpivot does not).
    return df.select(*ids, F.posexplode(values).alias("_pos", value))


def unpivot_days(
    df: DataFrame, ids: Sequence[str], value: str = "cumsum", date: str = "date", days: Sequence[str] | None = None
) -> DataFrame:
    """One row per input row and day column: ``ids``, ``date``, ``value``.
    Missing values are kept as NULL."""
    days = list(days) if days is not None else day_columns(df)
    long = _long_positions(df, ids, day_values(days), value)
    return long.select(*ids, F.element_at(_dates_of(days), F.col("_pos") + 1).alias(date), value)


def sum_days_by(
    df: DataFrame,
    key: str | Sequence[str],
    value: str = "cumsum",
    date: str = "date",
    days: Sequence[str] | None = None,
    along: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Dense per-key daily totals of a wide table: one row per key and day
    column, the sum over the key's rows with NULL counted as 0. ``along`` changes
    the array of a row's values, in the order of ``days``, before the sum.

    The rows are turned long before the sum so one aggregate serves every
    day; the partial aggregate leaves one row per key and day in each
    partition, and the day position becomes a date only after the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    days = list(days) if days is not None else day_columns(df)
    long = _long_positions(df, keys, along(day_values(days)) if along else day_values(days), "_v")
    summed = long.groupBy(*keys, "_pos").agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias(value))
    return summed.select(*keys, F.element_at(_dates_of(days), F.col("_pos") + 1).alias(date), value)


def rename_by_pattern(df: DataFrame, pattern: str, to: str) -> DataFrame:
    """Replace ``pattern`` by ``to`` in every column name; raise on a collision."""
    names = [re.sub(pattern, to, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming {pattern!r} to {to!r} makes duplicate columns: {names}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by name; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
