"""Reports built on the line lists and the daily series.

Line-list reports are single aggregates over placed rows (partial aggregate
before the shuffle). Reports on a daily series work on the small per-entity
daily table; windows are partitioned by entity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band
from tallyframe.functions.dates import days_between, strict_dmy_date, utc_date, week_start
from tallyframe.functions.names import PROVINCE_ALIASES, canonical_name
from tallyframe.functions.rates import per_million, ratio
from tallyframe.operators.population import join_population
from tallyframe.plans import feeds, line_lists
from tallyframe.plans.line_lists import CASE_DATE, DEATH_DATE, placed
from tallyframe.plans.population import build_province_population
from tallyframe.sources.tables import Tables

DELAY_BUCKETS = ["<0", "0", "1", "2", "3-6", "7-13", "14-29", "30+"]


def _placed_cases(t: Tables, *keep: str) -> DataFrame:
    return placed(t.case_lines, CASE_DATE, keep=keep)


def _with_delay(rows: DataFrame) -> DataFrame:
    """Add ``delay``: UTC date of ``loaded_at`` minus the report date, in days."""
    return rows.withColumn("delay", days_between(utc_date("loaded_at"), F.col("date")))


def weekly_counts(t: Tables) -> DataFrame:
    return _placed_cases(t).groupBy("province", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("count")
    )


def weekly_province_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per province and week (Monday start), absolute and per million."""
    t = Tables(spark, base_dir)
    counted = join_population(weekly_counts(t), build_province_population(t.population_pages), "province")
    return counted.select("province", "week_start", "count", per_million("count", "population").alias("count_per_MM"))


def travel_related_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly share of cases reporting travel per province."""
    rows = _placed_cases(Tables(spark, base_dir), "travel_yn")
    out = rows.groupBy("province", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count(F.when(F.col("travel_yn") == F.lit("1"), 1)).alias("n_travel"),
    )
    return out.withColumn("travel_share", ratio("n_travel", "n_cases"))


def sex_age_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per province, age band and recorded sex."""
    rows = _placed_cases(Tables(spark, base_dir), "age", "sex")
    return rows.groupBy("province", age_band("age").alias("age"), "sex").agg(F.count(F.lit(1)).alias("n_cases"))


def _cases_and_deaths(t: Tables, key: str, key_expr=None) -> DataFrame:
    """Placed case and death rows counted per ``key`` (``key_expr`` computes it
    from the placed rows), side by side; 0 where a side has none."""
    expr = (key_expr if key_expr is not None else F.col(key)).alias(key)
    cases = placed(t.case_lines, CASE_DATE, keep=("age",)).groupBy(expr).agg(F.count(F.lit(1)).alias("cases"))
    deaths = placed(t.death_lines, DEATH_DATE, keep=("age",)).groupBy(expr).agg(F.count(F.lit(1)).alias("deaths"))
    both = cases.join(deaths, on=key, how="full").select(
        key, F.coalesce("cases", F.lit(0)).alias("cases"), F.coalesce("deaths", F.lit(0)).alias("deaths")
    )
    return both.withColumn("cfr", ratio("deaths", "cases"))


def case_fatality_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported deaths per reported case for each province."""
    return _cases_and_deaths(Tables(spark, base_dir), "province")


def case_fatality_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported deaths per reported case for each age band."""
    return _cases_and_deaths(Tables(spark, base_dir), "age", age_band("age"))


def reporting_delay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting delays per province in fixed buckets."""
    rows = _with_delay(_placed_cases(Tables(spark, base_dir), "loaded_at"))
    d = F.col("delay")
    bucket = (
        F.when(d < 0, "<0")
        .when(d == 0, "0")
        .when(d == 1, "1")
        .when(d == 2, "2")
        .when(d <= 6, "3-6")
        .when(d <= 13, "7-13")
        .when(d <= 29, "14-29")
        .otherwise("30+")
    )
    return rows.groupBy("province", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))


def late_report_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province and report day: rows, rows that arrived within a day, and
    the late share."""
    rows = _with_delay(_placed_cases(Tables(spark, base_dir), "loaded_at"))
    out = rows.groupBy("province", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay").isin(0, 1), 1)).alias("n_first_day"),
    )
    return out.withColumn("late_share", F.lit(1.0) - ratio("n_first_day", "n_rows"))


def approx_reporting_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile reporting delay per province
    (rank error at most ``1/accuracy`` of the rows)."""
    rows = _with_delay(_placed_cases(Tables(spark, base_dir), "loaded_at"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("province").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return out.select(
        "province",
        "n_rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_distinct_cases(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct case numbers per province (HyperLogLog++, relative
    standard deviation ``rsd``) next to the exact row count."""
    lines = Tables(spark, base_dir).case_lines.filter(F.col("province").isNotNull())
    named = lines.select(canonical_name("province", PROVINCE_ALIASES).alias("province"), "case_id")
    return named.groupBy("province").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("case_id", rsd).alias("approx_cases")
    )


def approx_top_sources(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent case sources (a top-k report). Counts are exact:
    one aggregate with a map-side partial count, then a bounded top-k."""
    lines = Tables(spark, base_dir).case_lines.filter(F.col("case_source").isNotNull())
    counted = lines.groupBy("case_source").agg(F.count(F.lit(1)).alias("approx_rows"))
    top = counted.orderBy(F.col("approx_rows").desc(), F.col("case_source").asc()).limit(n)
    w = Window.orderBy(F.col("approx_rows").desc(), F.col("case_source").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "case_source", "approx_rows")


def _case_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_lists.province_cases_series(spark, base_dir)


def rolling_7day_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing average of new cases per province on a gap-free
    calendar, absolute and per million."""
    s = _case_series(spark, base_dir).select("province", "date", "count")
    bounds = s.groupBy("province").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    # One row per calendar day of each province's span; bounded by days, not rows.
    days = bounds.select("province", F.explode(F.sequence("first", "last")).alias("date"))
    filled = days.join(s.select("province", "date", "count"), on=["province", "date"], how="left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long")
    )
    w = Window.partitionBy("province").orderBy("date").rowsBetween(-6, Window.currentRow)
    out = filled.withColumn("avg_7d", F.sum("count").over(w) / F.lit(7.0))
    pops = build_province_population(Tables(spark, base_dir).population_pages)
    out = join_population(out, pops, "province")
    return out.select(
        "province", "date", "count", "avg_7d", per_million("avg_7d", "population").alias("avg_7d_per_MM")
    )


def province_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest cumulative cases per province with rate, day axis and rank."""
    s = _case_series(spark, base_dir)
    latest = s.groupBy("province").agg(
        F.max_by(F.struct("date", "cumsum", "cumsum_per_MM", "num_days"), "date").alias("r"),
        F.count(F.lit(1)).alias("n_report_days"),
    )
    latest = latest.select(
        "province",
        F.col("r.date").alias("last_date"),
        F.col("r.cumsum").alias("cumsum"),
        F.col("r.cumsum_per_MM").alias("cumsum_per_MM"),
        F.col("r.num_days").alias("num_days"),
        "n_report_days",
    )
    # The ranking window runs over one row per province, a table bounded by the
    # number of provinces, so a single window partition is enough.
    w = Window.orderBy(F.col("cumsum_per_MM").desc_nulls_last())
    ranked = latest.withColumn("_rank", F.rank().over(w))
    return ranked.select(
        "province",
        "last_date",
        "cumsum",
        "cumsum_per_MM",
        "num_days",
        "n_report_days",
        F.when(F.col("cumsum_per_MM").isNotNull(), F.col("_rank")).cast("int").alias("rank"),
    )


def days_to_threshold(spark: SparkSession, base_dir: str, thresholds: tuple[int, ...] = (100, 1_000, 10_000)) -> DataFrame:
    """Days from each province's first report until its running total reached
    each threshold (NULL when never reached)."""
    s = _case_series(spark, base_dir)
    aggs = [F.min("date").alias("first_date")]
    for n in thresholds:
        aggs.append(F.min(F.when(F.col("cumsum") >= n, F.col("num_days"))).alias(f"days_to_{n}"))
    return s.groupBy("province").agg(*aggs)


def growth_doubling_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day growth factor of cumulative cases and the implied doubling time."""
    s = _case_series(spark, base_dir).select("province", "date", "cumsum")
    # The latest row on or before date - 7 days: a range frame over day numbers.
    day = F.unix_date("date")
    w = (
        Window.partitionBy("province")
        .orderBy(day)
        .rangeBetween(Window.unboundedPreceding, -7)
    )
    prior = F.max_by("cumsum", "date").over(w)
    out = s.withColumn("prior_cumsum", prior)
    growth = ratio("cumsum", "prior_cumsum")
    out = out.withColumn("growth_7d", growth)
    doubling = F.when(
        F.col("growth_7d") > 1, F.lit(7 * math.log(2)) / F.log(F.col("growth_7d"))
    )
    return out.withColumn("doubling_days", doubling).select(
        "province", "date", "cumsum", "prior_cumsum", "growth_7d", "doubling_days"
    )


def test_positivity_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cases per new test per province from the line list and the
    testing feed (tests credited to the province of their health region)."""
    t = Tables(spark, base_dir)
    cases = weekly_counts(t).withColumnRenamed("count", "cases")
    tests = feeds.metric_series(t, "testing").series.select("health_region", "date", "count")
    region_province = t.health_regions.groupBy("hr_name").agg(
        F.max_by("province", F.struct("updated_at", "hr_id")).alias("province")
    )
    tests = tests.join(region_province.withColumnRenamed("hr_name", "health_region"), "health_region", "inner")
    tests = tests.groupBy("province", week_start("date").alias("week_start")).agg(
        F.sum("count").cast("long").alias("tests")
    )
    both = cases.join(tests, on=["province", "week_start"], how="full").select(
        "province",
        "week_start",
        F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
        F.coalesce("tests", F.lit(0)).cast("long").alias("tests"),
    )
    return both.withColumn("positivity", ratio("cases", "tests"))


def testing_positivity_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cases per new test per health region: the finer grain of the
    province positivity report.

    Cases are the line-list rows with a valid report date and a named region
    (``Not Reported`` is not a region); tests are the region's daily test
    increases from the feed. Weeks with cases but no tests, or tests but no
    cases, are kept with a zero on the missing side and a NULL positivity
    when there are no tests.
    """
    t = Tables(spark, base_dir)
    region = F.col("health_region")
    cases = (
        t.case_lines.select("health_region", strict_dmy_date(CASE_DATE).alias("date"))
        .filter(F.col("date").isNotNull() & region.isNotNull() & (region != F.lit("Not Reported")))
        .groupBy("health_region", week_start("date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    latest = feeds.latest_values(
        feeds.typed_feed(t.cumulative_feed.filter(F.col("metric") == F.lit("testing"))), keep=()
    )
    tests = (
        feeds.increases(latest, "testing")
        .groupBy("health_region", week_start("date").alias("week_start"))
        .agg(F.sum("count").cast("long").alias("tests"))
    )
    both = cases.join(tests, on=["health_region", "week_start"], how="full").select(
        "health_region",
        "week_start",
        F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
        F.coalesce("tests", F.lit(0)).cast("long").alias("tests"),
    )
    return both.withColumn("positivity", ratio("cases", "tests"))
