"""Waves of an epidemic, found in the cases of the past 28 days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.rates import per_million
from tallyframe.operators.series import daily_counts
from tallyframe.plans.corrected import corrected_daily
from tallyframe.plans.curation import latest_versions
from tallyframe.plans.line_lists import CASE_DATE, placed
from tallyframe.plans.population import build_country_population, build_province_population
from tallyframe.plans.reported import staged
from tallyframe.sources.tables import Tables

#: Days whose cases count as recent.
RECENT_DAYS = 28
#: Days are numbered from 1970-01-01 here.
_WAVE_SCHEMA = "level string, name string, wave int, start int, end int, peak_day int, peak bigint"


def _waves(days: pd.DataFrame) -> pd.DataFrame:
    """The waves of one place, whose days with cases come in any order."""
    first = days["day"].min()
    counts = np.zeros(days["until"].iloc[0] - first + 1, dtype=np.int64)
    counts[days["day"] - first] = days["count"]
    recent = counts.cumsum()
    recent[RECENT_DAYS:] -= recent[:-RECENT_DAYS].copy()
    found, wave, lowest = [], None, 0
    for day, now in enumerate(recent.tolist(), int(first)):
        if wave is None:
            lowest = min(lowest, now)
            if now > 0 and now >= 2 * lowest:
                wave = {"start": day, "end": None, "peak_day": day, "peak": now}
                found.append(wave)
        elif now > wave["peak"]:
            wave.update(peak_day=day, peak=now)
        elif 2 * now <= wave["peak"]:
            wave["end"] = day
            wave, lowest = None, now
    out = pd.DataFrame(found, columns=["start", "end", "peak_day", "peak"]).astype({"end": "Int32"})
    return out.assign(level=days["level"].iloc[0], name=days["name"].iloc[0], wave=range(1, len(out) + 1))


def waves(daily: DataFrame) -> DataFrame:
    """The waves of each place (``level``, ``name``) from its daily ``count``, where days
    without a row count 0 up to the latest ``date`` of the level.

    A wave ends once recent cases are down to half of its peak. The next starts once
    they are twice the lowest number since. One place's days make one group, so its size
    depends on the calendar and not on the number of cases.
    """
    until = daily.groupBy("level").agg(F.unix_date(F.max("date")).alias("until"))
    # One row per level, and levels are few. A shuffle by level would put each into one task.
    days = daily.join(F.broadcast(until), "level").select("level", "name", F.unix_date("date").alias("day"), "count", "until")
    dates = [F.date_from_unix_date(day).alias(date) for day, date in (("start", "start_date"), ("end", "end_date"), ("peak_day", "peak_date"))]
    return days.groupBy("level", "name").applyInPandas(_waves, _WAVE_SCHEMA).select("level", "name", "wave", *dates, "peak")


def epidemic_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start, peak and end of each wave in every country and province."""
    t = Tables(spark, base_dir)
    countries = corrected_daily(t.world_confirmed).select(F.lit("country").alias("level"), F.col("country").alias("name"), "date", "count")
    cases = placed(latest_versions(t.case_lines, "case_id", [CASE_DATE, "province"]), CASE_DATE)
    provinces = daily_counts(cases, "province").select(F.lit("province").alias("level"), F.col("province").alias("name"), "date", "count")
    daily = staged(spark, "daily_counts", countries.unionByName(provinces))
    pops = build_country_population(spark, t.population_pages).select(F.lit("country").alias("level"), F.col("country").alias("name"), "population")
    of_provinces = build_province_population(t.population_pages)
    pops = pops.unionByName(of_provinces.select(F.lit("province").alias("level"), F.col("province").alias("name"), "population"))
    found = waves(daily)
    return found.join(pops, ["level", "name"], "left").select(*found.columns, per_million("peak", "population").alias("peak_per_MM"))
