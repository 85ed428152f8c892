"""Daily monitoring: active cases per province and alerts per health region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.rates import per_million
from tallyframe.operators.latest import latest_per_key
from tallyframe.operators.population import join_population
from tallyframe.operators.series import carried_forward, daily_counts, running_total
from tallyframe.plans.feeds import typed_feed
from tallyframe.plans.line_lists import CASE_DATE, DEATH_DATE, placed, region_daily_counts
from tallyframe.plans.population import build_province_population
from tallyframe.plans.reported import staged
from tallyframe.sources.tables import Tables

#: Days of the baseline, counted back from the judged day.
BASELINE_FROM, BASELINE_TO = 9, 3
LEAST_CASES, DEVIATIONS = 3, 3


def unusual_days(daily: DataFrame, entity: str) -> DataFrame:
    """Days of ``daily`` (``entity``, ``date``, ``count``; days without a row count 0) with
    at least ``LEAST_CASES`` and more than ``threshold``: ``expected``, the mean of the
    baseline days, plus three of their sample standard deviations.

    The baseline ends before the days whose reports are still incomplete, so an outbreak
    does not raise its own threshold. Whether a count exceeds it is decided in whole
    numbers: with the n baseline counts' sum s and sum of squares q, count > threshold
    exactly when nc > s and (n - 1)(nc - s)^2 > 9n(nq - s^2).
    """
    n = BASELINE_FROM - BASELINE_TO + 1
    place = F.unix_date("date")
    before = Window.partitionBy(entity).orderBy(place).rangeBetween(-BASELINE_FROM, -BASELINE_TO)
    exact = F.col("count").cast("decimal(12,0)")
    judged = daily.select(
        "*",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_s"),
        F.coalesce(F.sum((exact * exact).cast("decimal(24,0)")).over(before), F.lit(0)).cast("decimal(28,0)").alias("_q"),
        F.min("date").over(Window.partitionBy(entity)).alias("_first"),
    ).filter((F.col("count") >= LEAST_CASES) & (F.datediff("date", "_first") >= BASELINE_FROM))
    s = F.col("_s").cast("decimal(14,0)")
    above = (exact * n - s).cast("decimal(15,0)")
    spread = (F.col("_q") * n - s * s).cast("decimal(30,0)")
    exceeds = (above > 0) & ((above * above).cast("decimal(30,0)") * (n - 1) > spread * (DEVIATIONS**2 * n))
    expected = F.col("_s") / F.lit(float(n))
    deviation = F.sqrt(spread.cast("double") / float(n * (n - 1)))
    return judged.filter(exceeds).select(entity, "date", "count", expected.alias("expected"), (expected + DEVIATIONS * deviation).alias("threshold"))


def outbreak_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a health region reported unusually many cases for its last weeks."""
    return unusual_days(region_daily_counts(Tables(spark, base_dir).case_lines), "health_region")


def recoveries(feed: DataFrame) -> DataFrame:
    """Changes of the known recoveries per ``province`` and ``date``, from the running
    totals of its health regions. A date without a value keeps the region's last one."""
    region = ["province", "health_region"]
    typed = typed_feed(feed.filter(F.col("metric") == "recovered")).select(*region, "date", "value", "loaded_at")
    chosen = latest_per_key(typed.filter("date IS NOT NULL"), [*region, "date"], ["loaded_at", F.col("value").isNotNull(), "value"])
    previous = F.lag("value").over(Window.partitionBy(*region).orderBy("date"))
    changes = chosen.filter("value IS NOT NULL").withColumn("change", F.col("value") - F.coalesce(previous, F.lit(0)))
    return changes.groupBy("province", "date").agg(F.sum("change").alias("count"))


def active_cases(cases: DataFrame, deaths: DataFrame, recovered: DataFrame) -> DataFrame:
    """Running ``cases``, ``deaths`` and ``recovered`` per province and calendar day, and
    ``active`` ones, from the daily changes of each (``province``, ``date``, ``count``).

    Every province with cases has a row for each day from its first case to the latest
    day with cases anywhere. The three sources' changes are added on the days that have
    any, and only the totals are then carried over the calendar."""
    sources = {"cases": cases, "deaths": deaths, "recovered": recovered}
    changes = [
        df.select("province", "date", *[(F.col("count") if own == name else F.lit(0)).cast("long").alias(own) for own in sources])
        for name, df in sources.items()
    ]
    daily = changes[0].union(changes[1]).union(changes[2]).groupBy("province", "date").agg(*[F.sum(name).alias(name) for name in sources])
    for name in sources:
        daily = running_total(daily, "province", value=name, out=name)
    latest = F.lit(cases.agg(F.max("date")).first()[0]).cast("date")
    carried = carried_forward(daily.filter(F.col("date") <= latest), "province", last=latest)
    return carried.filter("cases > 0").withColumn("active", F.col("cases") - F.col("deaths") - F.col("recovered"))


def province_active_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active cases per province and day: reported ones less deaths and recoveries."""
    t = Tables(spark, base_dir)
    cases = staged(spark, "province_daily_counts", daily_counts(placed(t.case_lines, CASE_DATE), "province"))
    deaths = daily_counts(placed(t.death_lines, DEATH_DATE), "province")
    active = active_cases(cases, deaths, recoveries(t.cumulative_feed))
    joined = join_population(active, build_province_population(t.population_pages), "province")
    return joined.select("province", "date", "cases", "deaths", "recovered", "active", per_million("active", "population").alias("active_per_MM"))
