"""Series and checks from the wide world feeds (one column per day).

A country has many rows (sub-national units and repeats). The daily total of
a country is one aggregate over the unpivoted rows: the partial aggregate
leaves one row per country and day in each partition, so the shuffle is
bounded by countries x days whatever the number of source rows. The daily
series is then a window per country over a few hundred rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_column_date
from tallyframe.functions.names import COUNTRY_ALIASES, canonical_name
from tallyframe.functions.rates import ratio
from tallyframe.operators.population import join_population, unmatched_entities, with_rates
from tallyframe.operators.series import days_since_first, difference_from_previous, keep_changes
from tallyframe.operators.shape import day_columns, rename_columns, sum_days_by, unpivot_days
from tallyframe.plans.line_lists import SeriesResult
from tallyframe.plans.population import build_country_population
from tallyframe.plans.reported import reported_series, write_reports
from tallyframe.sources.tables import Tables

WORLD_SERIES_COLUMNS = ["country", "date", "num_days", "count", "cumsum", "count_per_MM", "cumsum_per_MM"]
FEEDS = {"confirmed": "world_confirmed", "deaths": "world_deaths", "recovered": "world_recovered"}
SERIES_OF_FEED = {"confirmed": "world_cases_series", "deaths": "world_deaths_series", "recovered": "world_recovered_series"}
ID_COLUMNS = 4


def country_totals(wide: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Dense cumulative totals per country and day: every day column, NULL as 0."""
    named = wide.withColumn("country", canonical_name("country_region", aliases))
    return sum_days_by(named, "country")


def daily_changes(wide: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Daily changes per country from a wide cumulative feed: ``count`` is the
    change from the previous day (0 on the first), rows with no change are
    dropped and downward corrections kept. One row per country and changed
    day, so the table is bounded by countries x days."""
    totals = country_totals(wide, aliases)
    diffed = difference_from_previous(totals, "country", "date", "cumsum", "count", first=0)
    return days_since_first(keep_changes(diffed), "country")


def series_from_changes(changed: DataFrame, pops: DataFrame) -> SeriesResult:
    """The published series (rates per million people) and its countries
    without a population, from the daily changes."""
    unmatched = unmatched_entities(changed, pops, "country")
    series = with_rates(join_population(changed, pops, "country")).select(*WORLD_SERIES_COLUMNS)
    return SeriesResult(series, unmatched)


def world_series(wide: DataFrame, pops: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> SeriesResult:
    """Daily changes per country from a wide cumulative feed with rates per
    million people (see ``daily_changes``)."""
    return series_from_changes(daily_changes(wide, aliases), pops)


def _series(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    t = Tables(spark, base_dir)
    pops = build_country_population(spark, t.population_pages)
    return reported_series(spark, SERIES_OF_FEED[feed], daily_changes(t.read(FEEDS[feed])), lambda daily: series_from_changes(daily, pops))


def world_cases_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily confirmed-case changes per country with rates."""
    return _series(spark, base_dir, "confirmed")


def world_deaths_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily death changes per country with rates."""
    return _series(spark, base_dir, "deaths")


def world_recovered_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily recovery changes per country with rates."""
    return _series(spark, base_dir, "recovered")


def subregion_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense cumulative confirmed totals per country and day."""
    return country_totals(Tables(spark, base_dir).world_confirmed).select("country", "date", "cumsum")


def wide_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The confirmed matrix as long rows, one per source row and day, NULLs kept."""
    wide = Tables(spark, base_dir).world_confirmed
    return unpivot_days(wide, ["province_state", "country_region"])


def global_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worldwide cumulative and new confirmed cases per day, every day listed."""
    wide = Tables(spark, base_dir).world_confirmed.withColumn("world", F.lit(1))
    totals = sum_days_by(wide, "world")
    diffed = difference_from_previous(totals, "world", "date", "cumsum", "count", first=0)
    return diffed.select("date", "count", "cumsum")


def world_negative_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a country's summed total fell, for the three feeds."""
    t = Tables(spark, base_dir)
    pops = build_country_population(spark, t.population_pages)
    parts = []
    for feed, table in FEEDS.items():
        s = world_series(t.read(table), pops).series.filter(F.col("count") < 0)
        parts.append(s.select(F.lit(feed).alias("feed"), "country", "date", "count", "cumsum"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def world_country_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final confirmed, death and recovery totals per country and deaths per
    confirmed case."""
    t = Tables(spark, base_dir)
    pops = build_country_population(spark, t.population_pages)
    finals = []
    for feed, name in (("confirmed", "confirmed"), ("deaths", "deaths"), ("recovered", "recovered")):
        s = world_series(t.read(FEEDS[feed]), pops).series
        finals.append(s.groupBy("country").agg(F.max_by("cumsum", "date").alias(name)))
    out = finals[0].join(finals[1], "country", "full").join(finals[2], "country", "full")
    return out.select(
        "country",
        "confirmed",
        "deaths",
        "recovered",
        ratio("deaths", "confirmed").alias("deaths_per_confirmed"),
    )


def top_countries_per_million(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most confirmed cases per million at their
    latest change (a top-k report)."""
    s = world_cases_series(spark, base_dir)
    latest = s.groupBy("country").agg(F.max_by(F.struct("date", "cumsum", "cumsum_per_MM"), "date").alias("r"))
    latest = latest.select("country", "r.*").filter(F.col("cumsum_per_MM").isNotNull())
    top = latest.orderBy(F.col("cumsum_per_MM").desc(), F.col("country").asc()).limit(n)
    w = Window.orderBy(F.col("cumsum_per_MM").desc(), F.col("country").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "date", "cumsum", "cumsum_per_MM")


def wide_header_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout checks of the three wide feeds: day columns that parse, gaps
    between days, and NULL cells."""
    t = Tables(spark, base_dir)
    parts = []
    for feed, table in FEEDS.items():
        wide = t.read(table)
        candidates = wide.columns[ID_COLUMNS:]
        # The staged feeds name days in one form only; the source's own files have another.
        good = [c for c in candidates if c.startswith("d_") and day_column_date(c) is not None]
        dates = sorted(day_column_date(c) for c in good)
        first = datetime.date.fromisoformat(dates[0]) if dates else None
        last = datetime.date.fromisoformat(dates[-1]) if dates else None
        span = (last - first).days + 1 if dates else 0
        missing = span - len(set(dates)) if dates else None
        cells = F.expr("array(" + ", ".join("`" + c + "`" for c in good) + ")") if good else None
        nulls = F.size(F.filter(cells, lambda v: v.isNull())) if good else F.lit(0)
        stats = wide.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(nulls.cast("long")), F.lit(0)).cast("long").alias("n_null_cells"))
        parts.append(
            stats.select(
                F.lit(feed).alias("feed"),
                "n_rows",
                F.lit(len(good)).cast("int").alias("n_day_columns"),
                F.lit(len(candidates) - len(good)).cast("int").alias("n_bad_names"),
                F.lit(first).cast("date").alias("first_date"),
                F.lit(last).cast("date").alias("last_date"),
                F.lit(missing).cast("int").alias("n_missing_days"),
                "n_null_cells",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Columns of the source's own files that aren't days, with their names here.
SOURCE_COLUMNS = {"Province/State": "province_state", "Country/Region": "country_region", "Lat": "latitude", "Long": "longitude"}


def daily_panel(spark: SparkSession, feeds: Mapping[str, DataFrame], pops: DataFrame) -> DataFrame:
    """Confirmed cases, deaths, recoveries and active cases per country and day, from the
    source's files as read (``feeds``: ``confirmed``, ``deaths``, ``recovered``).

    Each country of any file has a row for each day of any file. A file that lacks the
    country or the day gives NULL. Raises ``ValueError`` for a file without day columns
    or with one that can't be read. Countries without a population are reported.
    """
    totals, days = [], set()
    for feed, rows in feeds.items():
        own = day_columns(rows)
        unknown = set(rows.columns) - set(own) - set(SOURCE_COLUMNS)
        if unknown:
            raise ValueError(f"{feed}: columns that name no day: {sorted(unknown)[:5]}")
        days |= {day_column_date(name) for name in own}
        placed = rename_columns(rows, SOURCE_COLUMNS).filter(F.col("country_region").isNotNull())
        totals.append(country_totals(placed).select("country", "date", F.lit(feed).alias("feed"), "cumsum"))
    long = totals[0].union(totals[1]).union(totals[2])
    counted = long.groupBy("country", "date").pivot("feed", list(feeds)).agg(F.first("cumsum"))
    every_day = F.explode(F.array(*[F.lit(day).cast("date") for day in sorted(days)]))
    grid = long.select("country").distinct().select("country", every_day.alias("date"))
    active = F.col("confirmed") - F.col("deaths") - F.col("recovered")
    panel = join_population(grid.join(counted, ["country", "date"], "left").withColumn("active", active), pops, "country")
    write_reports(spark, "world_daily_panel", {"unmatched": unmatched_entities(long, pops, "country")})
    return panel.select("country", "date", *feeds, "active", (ratio("active", "population") * 1_000_000).alias("active_per_MM"))
