"""Series and reports from the long cumulative feed.

The feed has one row per health region, day and metric holding a running
total as text. Typing is one projection; choosing one value per region,
metric and day is an aggregate (latest load wins, then the larger value,
NULL losing); differencing is a window over each region's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import iso_date_str, strict_dmy_date
from tallyframe.functions.text import is_revised, parse_cumulative
from tallyframe.operators.latest import latest_per_key
from tallyframe.operators.population import join_population, unmatched_entities, with_rates
from tallyframe.operators.series import days_since_first, difference_from_previous, keep_increases
from tallyframe.plans.line_lists import PROVINCE_SERIES_COLUMNS, SeriesResult, province_series_from_counts
from tallyframe.plans.population import build_province_population, region_population
from tallyframe.plans.reported import reported_series, written
from tallyframe.sources.tables import Tables

TYPED_COLUMNS = ["health_region", "province", "metric", "date", "value", "revised", "loaded_at"]
FEED_KEY = ["health_region", "metric", "date"]


def typed_feed(feed: DataFrame) -> DataFrame:
    """Every feed row typed: strict ``date``, integer ``value`` (one trailing
    ``*`` dropped; other text NULL) and ``revised`` when the text ends in ``*``."""
    return feed.select(
        "health_region",
        "province",
        "metric",
        strict_dmy_date("report_date").alias("date"),
        parse_cumulative("cumulative").alias("value"),
        is_revised("cumulative").alias("revised"),
        "loaded_at",
    )


def latest_values(typed: DataFrame, keep: tuple[str, ...] = ("province",)) -> DataFrame:
    """One row per region, metric and date: the latest load, then the larger
    value, NULL losing. Rows without a date are left out. ``keep`` names the
    other columns to carry; the winning row travels whole through the
    shuffle, so callers drop what they do not use."""
    dated = typed.filter(F.col("date").isNotNull()).select(*FEED_KEY, *keep, "value", "revised", "loaded_at")
    order = [F.col("loaded_at"), F.col("value").isNotNull(), F.col("value"), F.col("revised")]
    return latest_per_key(dated, FEED_KEY, order)


def increases(latest: DataFrame, metric: str) -> DataFrame:
    """Daily increases of one metric per region: ``count`` = value minus the
    previous date's value (whatever the gap), kept when above 0, with
    ``cumsum`` = value and the day axis counted from the first increase."""
    rows = latest.filter(F.col("metric") == F.lit(metric)).select("health_region", "date", "value")
    diffed = difference_from_previous(rows, "health_region", "date", "value", "count")
    kept = keep_increases(diffed).withColumn("cumsum", F.col("value"))
    return days_since_first(kept, "health_region")


def metric_increases(tables: Tables, metric: str) -> DataFrame:
    """Daily increases of one metric per region from the raw feed."""
    latest = latest_values(typed_feed(tables.cumulative_feed.filter(F.col("metric") == F.lit(metric))), keep=())
    return increases(latest, metric)


def metric_series(tables: Tables, metric: str, pops: DataFrame | None = None) -> SeriesResult:
    pops = pops if pops is not None else region_population(tables.health_regions)
    return series_from_increases(metric_increases(tables, metric), pops)


def series_from_increases(counted: DataFrame, pops: DataFrame) -> SeriesResult:
    """The region series with rates, and its regions without a population."""
    unmatched = unmatched_entities(counted, pops, "health_region")
    joined = with_rates(join_population(counted, pops, "health_region"))
    cols = ["health_region"] + PROVINCE_SERIES_COLUMNS[1:]
    return SeriesResult(joined.withColumn("date_str", iso_date_str("date")).select(*cols), unmatched)


def _reported_metric_series(spark: SparkSession, base_dir: str, name: str, metric: str) -> DataFrame:
    t = Tables(spark, base_dir)
    pops = region_population(t.health_regions)
    undated = t.cumulative_feed.filter((F.col("metric") == metric) & strict_dmy_date("report_date").isNull())
    return reported_series(spark, name, metric_increases(t, metric), lambda daily: series_from_increases(daily, pops), undated)


def recovered_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily increases of recoveries per health region, with rates."""
    return _reported_metric_series(spark, base_dir, "recovered_series", "recovered")


def testing_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily increases of tests per health region, with rates."""
    return _reported_metric_series(spark, base_dir, "testing_series", "testing")


def recovered_series_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily recovery increases of the health regions summed per province and
    day, with running totals, day axis and rates from the province page.

    Each region is differenced on its own days first (a province total of
    running totals would mix regions that report on different days), and
    downward corrections are left out as in the region series. A region's
    rows are placed in the province named on the feed row, so regions the
    region table lacks still count.
    """
    t = Tables(spark, base_dir)
    latest = latest_values(typed_feed(t.cumulative_feed.filter(F.col("metric") == F.lit("recovered"))))
    rows = latest.select("health_region", "province", "date", "value")
    kept = keep_increases(difference_from_previous(rows, "health_region", "date", "value", "count"))
    daily = (
        kept.filter(F.col("province").isNotNull())
        .groupBy("province", "date")
        .agg(F.sum("count").cast("long").alias("count"))
    )
    return province_series_from_counts(daily, build_province_population(t.population_pages)).series


def feed_typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row with typed date and value and the revision flag, written as a
    table with a count of the rows that lack a date or a value."""
    missing = {f"null_{name}s": F.count_if(F.col(name).isNull()) for name in ("date", "value")}
    return written(spark, "feed_typed_load", typed_feed(Tables(spark, base_dir).cumulative_feed).select(*TYPED_COLUMNS), missing)


def feed_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage per region and metric: dates, missing values, first and last date."""
    latest = latest_values(typed_feed(Tables(spark, base_dir).cumulative_feed), keep=())
    return latest.groupBy("health_region", "metric").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_missing"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.count("value") == 0).alias("all_missing"),
    )


def feed_revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every date on which a region's running total fell below the previous
    date's value."""
    latest = latest_values(typed_feed(Tables(spark, base_dir).cumulative_feed), keep=())
    w = Window.partitionBy("health_region", "metric").orderBy("date")
    prev = latest.withColumn("previous_value", F.lag("value").over(w))
    drops = prev.filter(F.col("value") < F.col("previous_value"))
    return drops.select(
        "health_region",
        "metric",
        "date",
        "previous_value",
        "value",
        (F.col("previous_value") - F.col("value")).alias("drop"),
        F.coalesce(F.col("revised"), F.lit(False)).alias("starred"),
    )

