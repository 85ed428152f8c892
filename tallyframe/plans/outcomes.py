"""What became of reported cases, when many were followed only briefly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band
from tallyframe.functions.dates import days_between, strict_dmy_date
from tallyframe.plans.curation import latest_versions
from tallyframe.plans.line_lists import CASE_DATE, DEATH_DATE
from tallyframe.plans.reported import staged
from tallyframe.sources.tables import Tables


def risk_by_day(followed: DataFrame) -> DataFrame:
    """The share of each ``age`` that has died by each day with deaths, from cases counted
    (``n``) by the ``day`` until which they were followed and by whether they ``died`` then.

    This is the product-limit estimate: each day's deaths are set against the cases still
    followed on that day, so recent cases count for as long as they are known.
    """
    days = followed.groupBy("age", "day").agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("died"), F.col("n"))), F.lit(0)).alias("deaths"))
    later = Window.partitionBy("age").orderBy(F.desc("day"))
    so_far = Window.partitionBy("age").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum("n").over(later)).filter("deaths > 0")
    survived = F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far)
    return at_risk.select("age", "day", "at_risk", "deaths", (1 - survived).alias("risk"))


def death_risk_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk per age band that a reported case has died by each day after its report."""
    t = Tables(spark, base_dir)
    cases = latest_versions(t.case_lines, "case_id", [CASE_DATE, "age"])
    cases = cases.select("case_id", strict_dmy_date(CASE_DATE).alias("reported"), age_band("age").alias("age")).filter("reported IS NOT NULL")
    deaths = latest_versions(t.death_lines, "death_id", ["case_id", DEATH_DATE])
    deaths = deaths.select("case_id", strict_dmy_date(DEATH_DATE).alias("died_on")).filter("died_on IS NOT NULL")
    of_case = deaths.groupBy("case_id").agg(F.min("died_on").alias("died_on"), F.max("died_on").alias("last"))
    # Counted by dates at once, so that the cases are read only once. Deaths without a
    # case stay for their dates.
    counted = cases.join(of_case, "case_id", "full").groupBy("age", "reported", "died_on").agg(F.count("*").alias("n"), F.max("last").alias("last"))
    counted = staged(spark, "cases_by_outcome", counted)
    end = counted.agg(F.greatest(F.max("reported"), F.max("last"))).first()[0]
    day = F.greatest(days_between(F.coalesce("died_on", F.lit(end).cast("date")), "reported"), F.lit(0).cast("long"))
    return risk_by_day(counted.filter("reported IS NOT NULL").select("age", day.alias("day"), F.col("died_on").isNotNull().alias("died"), "n"))
