"""The federation and its provinces next to the countries of the world.

Epidemics began on different days, so places are compared at the same number of days
since their first report. A place's curve is a step function: it holds its latest total
until the next report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.population import join_population, with_rates
from tallyframe.operators.series import carried_forward, daily_counts, days_since_first, running_total
from tallyframe.plans.line_lists import CASE_DATE, placed, province_series_from_counts
from tallyframe.plans.population import build_country_population, build_province_population
from tallyframe.plans.reported import staged
from tallyframe.plans.world import world_series
from tallyframe.sources.tables import Tables

#: The province page's row for the whole federation.
FEDERATION = "Total"


def standing(subjects: DataFrame, peers: DataFrame) -> DataFrame:
    """``subjects`` (``level``, ``name``, ``num_days``, ``value``) with where they stand
    among ``peers`` (``name``, ``num_days``, ``value``) on each day of their curves:
    ``n_countries`` that reach the day, ``n_below`` with a lower value, ``country_median``.

    Subjects and peers of a day are ordered by value together and counted from below, so
    no subject is paired with a peer. A day's group has one row per place.
    """
    places = subjects.filter("value IS NOT NULL").unionByName(peers.filter("value IS NOT NULL").withColumn("level", F.lit(None).cast("string")))
    curves = carried_forward(places, ["level", "name"], "num_days")
    is_peer = F.when(F.col("level").isNull(), 1).otherwise(0)
    day = Window.partitionBy("num_days")
    up_to = F.sum(is_peer).over(day.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    level_with = F.sum(is_peer).over(Window.partitionBy("num_days", "value"))
    ranked = curves.select(
        "*",
        F.sum(is_peer).over(day).alias("n_countries"),
        (up_to - level_with).alias("n_below"),
        F.percentile(F.when(F.col("level").isNull(), F.col("value")), 0.5).over(day).alias("country_median"),
    )
    return ranked.filter(F.col("level").isNotNull())


def province_world_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative cases per million of each province, and of the federation, on each day
    since its first report, with the countries that had fewer by then and their median."""
    t = Tables(spark, base_dir)
    pops = staged(spark, "province_population", build_province_population(t.population_pages))
    daily = staged(spark, "province_daily_counts", daily_counts(placed(t.case_lines, CASE_DATE), "province"))
    provinces = province_series_from_counts(daily, pops).series
    whole = daily.groupBy("date").agg(F.sum("count").alias("count")).withColumn("province", F.lit(FEDERATION))
    federation = with_rates(join_population(days_since_first(running_total(whole, "province"), "province"), pops, "province"))
    countries = world_series(t.world_confirmed, build_country_population(spark, t.population_pages)).series

    def curve(series: DataFrame, name: str, *level: str) -> DataFrame:
        return series.select(*[F.lit(own).alias("level") for own in level], F.col(name).alias("name"), "num_days", F.col("cumsum_per_MM").alias("value"))

    subjects = curve(provinces, "province", "province").union(curve(federation, "province", "federation"))
    return standing(subjects, curve(countries, "country")).select(
        "level", "name", "num_days", F.col("value").alias("cumsum_per_MM"), "n_countries", "n_below", "country_median"
    )
