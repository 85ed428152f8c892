"""The case line list for open use, in which nobody stands alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band
from tallyframe.functions.dates import strict_dmy_date
from tallyframe.functions.names import PROVINCE_ALIASES, canonical_name
from tallyframe.plans.curation import latest_versions
from tallyframe.plans.line_lists import CASE_DATE
from tallyframe.plans.reported import staged, write_reports, written
from tallyframe.sources.tables import Tables

#: What is published of a case. The last attribute is given up first.
ATTRIBUTES = ["province", "month", "age", "sex", "health_region"]
#: The fewest cases that a published combination may describe.
LEAST_CASES = 5
#: Rows that one input row is repeated into at a time.
_REPEATS = 10_000


def coarsened(combinations: DataFrame, attributes: list[str], least: int) -> DataFrame:
    """Counted ``combinations`` (``attributes`` and ``n``) by the ``round`` that releases
    them: those of at least ``least`` cases first, the others after giving up their last
    attribute, and so on. What is still too rare with one attribute left has no round.

    Each round sums up what the one before left over, so the tables only shrink.
    """
    types = {field.name: field.dataType for field in combinations.schema}
    left, parts = combinations, []
    for number in range(1, len(attributes) + 1):
        kept = attributes[: len(attributes) - number + 1]
        if number > 1:
            left = left.groupBy(*kept).agg(F.sum("n").alias("n"))
        values = [F.col(name) if name in kept else F.lit(None).cast(types[name]).alias(name) for name in attributes]
        parts.append(left.filter(F.col("n") >= least).select(F.lit(number).alias("round"), *values, "n"))
        left = left.filter(F.col("n") < least)
    withheld = [F.lit(None).cast(types[name]).alias(name) for name in attributes]
    parts.append(left.select(F.lit(None).cast("int").alias("round"), *withheld, "n"))
    return reduce(DataFrame.unionByName, parts)


def repeated(counted: DataFrame) -> DataFrame:
    """One row for each of the ``n`` cases that a row stands for. A frequent row is first
    dealt out in parts, so that no task writes all of it."""
    parts = counted.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n - 1) div {_REPEATS}"))))
    size = F.least(F.lit(_REPEATS).cast("long"), F.col("n") - F.col("_part") * _REPEATS).cast("int")
    rows = parts.withColumn("_size", size).repartition(F.col("_part"), *counted.columns)
    return rows.withColumn("_row", F.explode(F.array_repeat(F.lit(True), F.col("_size")))).drop("n", "_part", "_size", "_row")


def public_line_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per released case, coarsened until at least five cases share its values.

    The released table is written as a dataset. The report ``rounds`` says how many cases
    each round released, and in its row without a round how many are withheld.
    """
    columns = [CASE_DATE, "province", "age", "sex", "health_region"]
    cases = latest_versions(Tables(spark, base_dir).case_lines, "case_id", columns).select(
        canonical_name("province", PROVINCE_ALIASES).alias("province"),
        F.trunc(strict_dmy_date(CASE_DATE), "month").alias("month"),
        age_band("age").alias("age"),
        "sex",
        "health_region",
    )
    combinations = staged(spark, "case_combinations", cases.groupBy(*ATTRIBUTES).agg(F.count("*").alias("n")))
    rounds = staged(spark, "released_combinations", coarsened(combinations, ATTRIBUTES, LEAST_CASES))
    write_reports(spark, "public_line_list", {"rounds": rounds.groupBy("round").agg(F.sum("n").alias("n_cases"))})
    return written(spark, "public_line_list", repeated(rounds.filter("round IS NOT NULL")))
