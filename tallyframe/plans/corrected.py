"""World feeds with later corrections carried back, and what builds on them.

A feed corrects itself by a total below the previous day's, which shows as a negative
count. Here such a correction lowers the days before it instead, row by row, so that a
country's counts add up to its latest total and none is negative.
"""

from __future__ import annotations

import datetime
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_column_date
from tallyframe.functions.names import COUNTRY_ALIASES, canonical_name
from tallyframe.functions.totals import corrected_totals
from tallyframe.operators.population import join_population, unmatched_entities, with_rates
from tallyframe.operators.series import difference_from_previous
from tallyframe.operators.shape import day_columns, day_values, sum_days_by
from tallyframe.plans.line_lists import SeriesResult
from tallyframe.plans.population import build_country_population
from tallyframe.plans.reported import reported_series, staged
from tallyframe.plans.world import FEEDS
from tallyframe.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0


def _days_in_order(wide: DataFrame) -> list[str]:
    return sorted(day_columns(wide), key=day_column_date)


def corrected_daily(wide: DataFrame) -> DataFrame:
    """``country``, ``date``, ``cumsum`` and ``count`` for every country and day column."""
    named = wide.withColumn("country", canonical_name("country_region", COUNTRY_ALIASES))
    totals = sum_days_by(named, "country", days=_days_in_order(wide), along=corrected_totals)
    return difference_from_previous(totals, "country", first=0)


def world_corrected_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily series per country of the three world feeds, every day listed, with gaps
    bridged and corrections carried back. Countries without a population are reported."""
    t = Tables(spark, base_dir)
    pops = build_country_population(spark, t.population_pages)
    daily = [corrected_daily(t.read(table)).withColumn("feed", F.lit(feed)) for feed, table in FEEDS.items()]

    def build(rows: DataFrame) -> SeriesResult:
        series = with_rates(join_population(rows, pops, "country"))
        return SeriesResult(
            series.select("feed", "country", "date", "count", "cumsum", "count_per_MM", "cumsum_per_MM"),
            unmatched_entities(rows, pops, "country"),
        )

    return reported_series(spark, "world_corrected_series", reduce(DataFrame.unionByName, daily), build)


def new_cases_by_place(wide: DataFrame, days: int = 7) -> DataFrame:
    """``new_cases`` of the last ``days`` days per country, ``province_state`` and
    coordinates. Rows without real coordinates are left out."""
    columns = _days_in_order(wide)
    dates = [datetime.date.fromisoformat(day_column_date(c)) for c in columns]
    before = sum(date <= dates[-1] - datetime.timedelta(days) for date in dates)
    located = wide.filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(
        canonical_name("country_region", COUNTRY_ALIASES).alias("country"),
        "province_state",
        "latitude",
        "longitude",
        corrected_totals(day_values(columns)).alias("totals"),
    )
    earlier = F.col("totals")[before - 1] if before else F.lit(0)
    new = F.sum(F.col("totals")[len(columns) - 1] - earlier).cast("long")
    return located.groupBy("country", "province_state", "latitude", "longitude").agg(new.alias("new_cases"))


def within_reach(places: DataFrame, value: str, reach_km: float, cell_km: float) -> DataFrame:
    """``places`` (with ``latitude`` and ``longitude``) with ``n_places``, the number of
    places at most ``reach_km`` away over the sphere, and ``nearby``, their sum of ``value``.
    A place counts itself.

    Places are points in space, so the poles and the 180th meridian need no care, and an
    arc is compared by its chord. Space is cut into cubes. Two cubes wholly within reach
    add each other's sums, and places are compared one by one only where the limit runs
    between their cubes. However many places crowd into one area, they are not paired.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(reach_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    per_block = math.ceil(chord / cell_km)
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    spot = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    points = places.withColumns({axis: at * EARTH_RADIUS_KM for axis, at in spot.items()})
    points = points.withColumn("cell", F.struct(*[F.floor(F.col(axis) / cell_km).alias(axis) for axis in spot]))
    points = staged(places.sparkSession, "located_places", points.withColumn("place", F.monotonically_increasing_id()))

    cells = points.groupBy("cell").agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    # Cubes in reach of each other lie in the same or in adjoining blocks of cubes.
    block = {axis: F.floor(F.col("cell")[axis] / per_block) for axis in spot}
    around = [F.explode(F.array(*[F.lit(step) for step in (-1, 0, 1)])).alias(f"to_{axis}") for axis in spot]
    mine = cells.select("cell")
    for step in around:
        mine = mine.select("*", step)
    mine = mine.select("cell", F.struct(*[(block[axis] + F.col(f"to_{axis}")).alias(axis) for axis in spot]).alias("block"))
    others = cells.select(F.col("cell").alias("other"), "n", "total", F.struct(*[at.alias(axis) for axis, at in block.items()]).alias("block"))

    def apart(extra: int) -> Column:
        steps = [F.greatest(F.abs(F.col("cell")[axis] - F.col("other")[axis]) + extra, F.lit(0)) for axis in spot]
        return F.sqrt(sum(step * step for step in steps)) * cell_km

    pairs = mine.join(others, "block").withColumn("inside", apart(1) <= chord).filter(F.col("inside") | (apart(-1) <= chord))
    pairs = staged(places.sparkSession, "cells_in_reach", pairs.drop("block"))
    whole = pairs.filter("inside").groupBy("cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    far = points.select(F.col("cell").alias("other"), *[F.col(axis).alias(f"other_{axis}") for axis in spot], F.col(value).alias("total"))
    gaps = [F.col(axis) - F.col(f"other_{axis}") for axis in spot]
    edge = points.select("place", "cell", *spot).join(pairs.filter("NOT inside").select("cell", "other"), "cell").join(far, "other")
    edge = edge.filter(F.sqrt(sum(gap * gap for gap in gaps)) <= chord).select("place", F.lit(1).cast("long").alias("n"), "total")
    sums = points.join(whole, "cell", "left").select("place", "n", "total").unionByName(edge).groupBy("place")
    counted = sums.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_places"), F.coalesce(F.sum("total"), F.lit(0)).alias("nearby"))
    return points.join(counted, "place").select(*places.columns, "n_places", "nearby")


def nearby_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """New confirmed cases of the past week within 1,000 km of every place in the feed."""
    places = new_cases_by_place(Tables(spark, base_dir).world_confirmed)
    return within_reach(places, "new_cases", reach_km=1000, cell_km=125).withColumnRenamed("nearby", "nearby_cases")
