"""Series from line lists: one row per reported case or death.

The shared shape of every job here: parse the report date strictly, apply
whole-value province aliases, set aside rows that cannot be placed, count per
entity and day (partial aggregate, then shuffle), and finish the small daily
table with windows partitioned by entity and a join to the population.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band
from tallyframe.functions.dates import iso_date_str, strict_dmy_date
from tallyframe.functions.names import PROVINCE_ALIASES, canonical_name
from tallyframe.operators.population import join_population, unmatched_entities, with_rates
from tallyframe.operators.series import counted_series, daily_counts, days_since_first, running_total
from tallyframe.plans.population import build_province_population, region_population
from tallyframe.plans.reported import reported_series, written
from tallyframe.sources.tables import Tables

CASE_DATE = "date_report"
DEATH_DATE = "date_death_report"

PROVINCE_SERIES_COLUMNS = [
    "province",
    "date",
    "date_str",
    "num_days",
    "count",
    "cumsum",
    "count_per_MM",
    "cumsum_per_MM",
]
AGE_SERIES_COLUMNS = ["province", "date", "date_str", "num_days", "age", "count", "cumsum"]


@dataclass
class SeriesResult:
    """A published series and the entities it could not give a population."""

    series: DataFrame
    unmatched: DataFrame


def placed(
    lines: DataFrame, date_col: str, aliases: Mapping[str, str] | None = PROVINCE_ALIASES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows with a province and a valid report date: ``province`` (aliased when
    ``aliases`` is given), ``date`` and the ``keep`` columns."""
    province = canonical_name("province", aliases) if aliases else F.col("province")
    out = lines.select(province.alias("province"), strict_dmy_date(date_col).alias("date"), *keep)
    return out.filter(F.col("province").isNotNull() & F.col("date").isNotNull())


def quarantine(lines: DataFrame, date_col: str, id_col: str) -> DataFrame:
    """Rows the series cannot place, with the reason: ``bad_date`` when the
    date is missing or invalid, else ``no_province``."""
    bad_date = strict_dmy_date(date_col).isNull()
    no_province = F.col("province").isNull()
    rejected = lines.filter(bad_date | no_province)
    return rejected.select(
        id_col,
        date_col,
        "province",
        "loaded_at",
        F.when(bad_date, F.lit("bad_date")).otherwise(F.lit("no_province")).alias("reason"),
    )


def province_series(rows: DataFrame, pops: DataFrame) -> SeriesResult:
    """Daily counts, running totals, day axis and rates from placed rows."""
    return province_series_from_counts(daily_counts(rows, "province"), pops)


def province_series_from_counts(counts: DataFrame, pops: DataFrame) -> SeriesResult:
    """The province series from daily counts (``province``, ``date``, ``count``)."""
    counted = days_since_first(running_total(counts, "province"), "province")
    unmatched = unmatched_entities(counted, pops, "province")
    joined = with_rates(join_population(counted, pops, "province"))
    series = joined.withColumn("date_str", iso_date_str("date")).select(*PROVINCE_SERIES_COLUMNS)
    return SeriesResult(series, unmatched)


def banded_counts(rows: DataFrame) -> DataFrame:
    """Rows counted per ``province``, ``date`` and age band (``age``)."""
    return daily_counts(rows.withColumn("age", age_band("age")), ["province", "age"])


def age_series(rows: DataFrame) -> DataFrame:
    """Daily counts per province and age band, running totals per band and the
    day axis per province. Rows need ``province``, ``date`` and ``age``."""
    return age_series_from_counts(banded_counts(rows))


def age_series_from_counts(counted: DataFrame) -> DataFrame:
    """The age series from counts per ``province``, ``date`` and ``age``."""
    # The province-wide window first: its exchange on province also satisfies
    # the band window, so both share one shuffle.
    counted = days_since_first(counted, "province")
    counted = running_total(counted, ["province", "age"])
    return counted.withColumn("date_str", iso_date_str("date")).select(*AGE_SERIES_COLUMNS)


def region_daily_counts(lines: DataFrame, date_col: str = CASE_DATE) -> DataFrame:
    """Rows counted per ``health_region`` and ``date``, those without either left out."""
    rows = lines.select("health_region", strict_dmy_date(date_col).alias("date")).filter(
        F.col("date").isNotNull()
        & F.col("health_region").isNotNull()
        & (F.col("health_region") != F.lit("Not Reported"))
    )
    return daily_counts(rows, "health_region")


def region_series(lines: DataFrame, regions: DataFrame, date_col: str = CASE_DATE) -> SeriesResult:
    """Daily counts per health region with rates from the region table."""
    counted = days_since_first(running_total(region_daily_counts(lines, date_col), "health_region"), "health_region")
    pops = region_population(regions)
    unmatched = unmatched_entities(counted, pops, "health_region")
    joined = with_rates(join_population(counted, pops, "health_region"))
    cols = ["health_region"] + PROVINCE_SERIES_COLUMNS[1:]
    return SeriesResult(joined.withColumn("date_str", iso_date_str("date")).select(*cols), unmatched)


def province_cases(tables: Tables, pops: DataFrame | None = None) -> SeriesResult:
    pops = pops if pops is not None else build_province_population(tables.population_pages)
    return province_series(placed(tables.case_lines, CASE_DATE), pops)


def province_deaths(tables: Tables, pops: DataFrame | None = None) -> SeriesResult:
    pops = pops if pops is not None else build_province_population(tables.population_pages)
    return province_series(placed(tables.death_lines, DEATH_DATE), pops)


def _reported_province_series(spark: SparkSession, base_dir: str, name: str, lines: str, date_col: str, key: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.read(lines)
    pops = build_province_population(t.population_pages)
    daily = daily_counts(placed(rows, date_col), "province")
    return reported_series(
        spark, name, daily, lambda counts: province_series_from_counts(counts, pops), quarantine(rows, date_col, key)
    )


def province_cases_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per province and report day with running totals, days since the
    first report and per-million rates."""
    return _reported_province_series(spark, base_dir, "province_cases_series", "case_lines", CASE_DATE, "case_id")


def province_deaths_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths per province and report day with running totals, days since the
    first report and per-million rates."""
    return _reported_province_series(spark, base_dir, "province_deaths_series", "death_lines", DEATH_DATE, "death_id")


def province_cases_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per raw province, report day and age band."""
    lines = Tables(spark, base_dir).case_lines
    return age_series(placed(lines, CASE_DATE, aliases=None, keep=("age",)))


def province_deaths_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths per raw province, report day and age band."""
    lines = Tables(spark, base_dir).death_lines
    return age_series(placed(lines, DEATH_DATE, aliases=None, keep=("age",)))


def health_region_case_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per health region and report day with rates from the region table."""
    t = Tables(spark, base_dir)
    return region_series(t.case_lines, t.health_regions).series


def line_list_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case rows that no series can place (bad date or no province), with the reason."""
    return written(spark, "line_list_quarantine", quarantine(Tables(spark, base_dir).case_lines, CASE_DATE, "case_id"))


def national_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily new and running case totals over all placed rows of the federation."""
    rows = placed(Tables(spark, base_dir).case_lines, CASE_DATE).withColumn("nation", F.lit(1))
    counted = counted_series(rows, "nation")
    return counted.withColumn("date_str", iso_date_str("date")).select("date", "date_str", "num_days", "count", "cumsum")
