"""Daily series operators: counting, differencing, running totals, day axis.

Every window here is partitioned by the series entity and runs on rows that
are already one per entity and day (or entity, day and band), so a window
partition holds at most a few thousand rows however many events came in. The
heavy step, counting raw rows, is a hash aggregate with a map-side partial
count, which also absorbs a hot entity before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import days_between, iso_date_str


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def daily_counts(df: DataFrame, keys: str | Sequence[str], date: str = "date", out: str = "count") -> DataFrame:
    """One row per key and date having rows, with the number of rows."""
    return df.groupBy(*_keys(keys), date).agg(F.count(F.lit(1)).alias(out))


def running_total(
    df: DataFrame,
    partition: str | Sequence[str],
    order: str = "date",
    value: str = "count",
    out: str = "cumsum",
) -> DataFrame:
    """Running sum of ``value`` per partition in ``order`` (rows frame)."""
    w = (
        Window.partitionBy(*_keys(partition))
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(value).over(w).cast("long"))


def days_since_first(
    df: DataFrame, partition: str | Sequence[str], date: str = "date", out: str = "num_days"
) -> DataFrame:
    """Calendar days since the partition's earliest surviving date."""
    w = Window.partitionBy(*_keys(partition))
    return df.withColumn(out, days_between(F.col(date), F.min(date).over(w)))


def difference_from_previous(
    df: DataFrame,
    partition: str | Sequence[str],
    order: str = "date",
    value: str = "cumsum",
    out: str = "count",
    first: int | None = None,
) -> DataFrame:
    """``value`` minus the previous row's ``value`` in ``order``, whatever the
    gap between them; NULL when either side is NULL. ``first`` replaces the
    undefined difference of each partition's first row when given."""
    w = Window.partitionBy(*_keys(partition)).orderBy(order)
    prev = F.lag(value).over(w)
    diff = F.col(value) - prev
    if first is not None:
        diff = F.when(prev.isNull() & (F.row_number().over(w) == 1), F.lit(first)).otherwise(diff)
    return df.withColumn(out, diff.cast("long"))


def keep_changes(df: DataFrame, col: str = "count") -> DataFrame:
    """Drop days with no change; downward corrections stay."""
    return df.filter(F.col(col) != 0)


def keep_increases(df: DataFrame, col: str = "count") -> DataFrame:
    """Drop days with no change and downward corrections."""
    return df.filter(F.col(col) > 0)


def with_date_str(df: DataFrame, date: str = "date", out: str = "date_str") -> DataFrame:
    return df.withColumn(out, iso_date_str(date))


def counted_series(df: DataFrame, entity: str | Sequence[str], date: str = "date") -> DataFrame:
    """From event rows keyed by entity and date: ``count``, ``cumsum`` and
    ``num_days`` per entity and date having rows."""
    entity = _keys(entity)
    counted = daily_counts(df, entity, date)
    counted = running_total(counted, entity, date)
    return days_since_first(counted, entity, date)


def carried_forward(df: DataFrame, keys: str | Sequence[str], axis: str = "date", last: Column | None = None) -> DataFrame:
    """One row for each step of ``axis`` (a date or a whole number) from a key's first row
    on: the values of its latest row up to then. A key ends with its own last row, or at
    ``last`` where that is later.

    Rows must be one per key and step. Each is repeated up to the next, so no calendar
    is joined, and the result is bounded by keys x steps."""
    following = F.lead(axis).over(Window.partitionBy(*_keys(keys)).orderBy(axis))
    end = F.coalesce(following - 1, F.col(axis) if last is None else F.greatest(axis, last))
    spread = df.withColumn("_end", end).withColumn("_step", F.explode(F.sequence(axis, "_end")))
    return spread.withColumn(axis, F.col("_step")).select(*df.columns)
