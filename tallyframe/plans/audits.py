"""Audits of the rules that map raw text to series entities and bands.

Each audit is one aggregate over the raw values (partial aggregate, then a
shuffle of distinct values only), so its cost is a scan of one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band
from tallyframe.functions.names import COUNTRY_ALIASES, PROVINCE_ALIASES, canonical_name
from tallyframe.plans import feeds, line_lists, world
from tallyframe.plans.population import build_country_population, build_province_population, region_population
from tallyframe.sources.tables import Tables


def age_band_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw age text of both line lists with its band and row count."""
    t = Tables(spark, base_dir)
    ages = t.case_lines.select("age").unionByName(t.death_lines.select("age"))
    counted = ages.groupBy("age").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.col("age").alias("age_raw"), age_band("age").alias("band"), "n_rows")


def _has_row(pops: DataFrame, key: str) -> DataFrame:
    return pops.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("has_population", F.lit(True))


def province_alias_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw province spelling in the line lists with its canonical name,
    row counts per list and whether the province page has it."""
    t = Tables(spark, base_dir)
    cases = t.case_lines.groupBy("province").agg(F.count(F.lit(1)).alias("n_case_rows"))
    deaths = t.death_lines.groupBy("province").agg(F.count(F.lit(1)).alias("n_death_rows"))
    # NULL is one of the raw values; a null-safe join keeps it as one row.
    both = cases.join(deaths, cases["province"].eqNullSafe(deaths["province"]), "full").select(
        F.coalesce(cases["province"], deaths["province"]).alias("province_raw"),
        F.coalesce("n_case_rows", F.lit(0)).alias("n_case_rows"),
        F.coalesce("n_death_rows", F.lit(0)).alias("n_death_rows"),
    )
    named = both.withColumn("province", canonical_name("province_raw", PROVINCE_ALIASES))
    pops = _has_row(build_province_population(t.population_pages), "province")
    joined = named.join(pops, on="province", how="left")
    return joined.select(
        "province_raw",
        "province",
        "n_case_rows",
        "n_death_rows",
        F.coalesce("has_population", F.lit(False)).alias("has_population"),
    )


def country_alias_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw country spelling in the three wide feeds with its canonical
    name, its row count in the confirmed feed and whether the population page
    has it."""
    t = Tables(spark, base_dir)
    raw = None
    for table in world.FEEDS.values():
        names = t.read(table).select("country_region")
        raw = names if raw is None else raw.unionByName(names)
    distinct = raw.distinct()
    counts = t.world_confirmed.groupBy("country_region").agg(F.count(F.lit(1)).alias("n_rows"))
    named = distinct.join(counts, distinct["country_region"].eqNullSafe(counts["country_region"]), "left").select(
        distinct["country_region"].alias("country_raw"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )
    named = named.withColumn("country", canonical_name("country_raw", COUNTRY_ALIASES))
    pops = _has_row(build_country_population(spark, t.population_pages), "country")
    joined = named.join(pops, on="country", how="left")
    return joined.select(
        "country_raw", "country", "n_rows", F.coalesce("has_population", F.lit(False)).alias("has_population")
    )


def folded_name(c: str) -> F.Column:
    """A name with runs of white space made one space, trimmed and lower-cased:
    the spelling differences a region join should forgive."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"[ \t\r\n]+", " ")))


def region_alias_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw health-region spelling of both line lists and the cumulative
    feed, with row counts per source and its match in the region table.

    ``match`` is ``exact`` when the raw text is a region name, ``folded`` when
    exactly one region name equals it up to case and white space (the name is
    then given), ``ambiguous`` when several do and ``none`` otherwise; NULL and
    ``Not Reported`` fall under ``none``. ``province`` is that of the matched
    region's latest row.
    """
    t = Tables(spark, base_dir)
    raw = (
        t.case_lines.select("health_region", F.lit("case").alias("src"))
        .unionByName(t.death_lines.select("health_region", F.lit("death").alias("src")))
        .unionByName(t.cumulative_feed.select("health_region", F.lit("feed").alias("src")))
    )
    # One aggregate over the three scans; each partial aggregate holds only
    # the distinct spellings it met.
    counted = raw.groupBy(F.col("health_region").alias("health_region_raw")).agg(
        *[F.count(F.when(F.col("src") == F.lit(s), 1)).alias(f"n_{s}_rows") for s in ("case", "death", "feed")]
    )
    regions = t.health_regions.groupBy("hr_name").agg(
        F.max_by("province", F.struct("updated_at", "hr_id")).alias("province")
    )
    exact = regions.select(F.col("hr_name").alias("exact_name"), F.col("province").alias("exact_province"))
    folded = regions.groupBy(folded_name("hr_name").alias("fold")).agg(
        F.min("hr_name").alias("folded_name"),
        F.min_by("province", "hr_name").alias("folded_province"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    joined = counted.join(exact, F.col("health_region_raw") == F.col("exact_name"), "left").join(
        folded, folded_name("health_region_raw") == F.col("fold"), "left"
    )
    unique = F.col("n_candidates") == 1
    return joined.select(
        "health_region_raw",
        F.coalesce("exact_name", F.when(unique, F.col("folded_name"))).alias("health_region"),
        F.when(F.col("exact_name").isNotNull(), F.col("exact_province"))
        .when(unique, F.col("folded_province"))
        .alias("province"),
        F.when(F.col("exact_name").isNotNull(), F.lit("exact"))
        .when(unique, F.lit("folded"))
        .when(F.col("n_candidates") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("none"))
        .alias("match"),
        "n_case_rows",
        "n_death_rows",
        "n_feed_rows",
    )


def unmatched_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per published series, the entities with no row in their population table."""
    t = Tables(spark, base_dir)
    countries = build_country_population(spark, t.population_pages)
    provinces = build_province_population(t.population_pages)
    regions = region_population(t.health_regions)
    found: list[tuple[str, DataFrame]] = []
    for feed, table in world.FEEDS.items():
        found.append((world.SERIES_OF_FEED[feed], world.world_series(t.read(table), countries).unmatched))
    found.append(("province_cases_series", line_lists.province_cases(t, provinces).unmatched))
    found.append(("province_deaths_series", line_lists.province_deaths(t, provinces).unmatched))
    found.append(("recovered_series", feeds.metric_series(t, "recovered", regions).unmatched))
    found.append(("testing_series", feeds.metric_series(t, "testing", regions).unmatched))
    out = None
    for name, df in found:
        part = df.select(F.lit(name).alias("dataset"), F.col(df.columns[0]).alias("entity"))
        out = part if out is None else out.unionByName(part)
    return out
