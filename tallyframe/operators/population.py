"""Population dimension operators: joins, rates, audits and patches.

Population tables are one row per entity (a country, province or health
region): tiny next to the facts. Joins use a plain left join and let adaptive
execution turn it into a broadcast join once the dimension's real size is
known, so a dimension that grows past the broadcast threshold falls back to
a shuffle join instead of overloading executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.rates import per_million

POPULATION_SCHEMA = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("population", T.LongType())]
)


def join_population(df: DataFrame, pops: DataFrame, key: str, population: str = "population") -> DataFrame:
    """Left-join ``pops[key, population]`` onto ``df``; unmatched rows stay with
    a NULL population."""
    return df.join(pops.select(key, population), on=key, how="left")


def with_rates(
    df: DataFrame,
    population: str = "population",
    columns: Sequence[tuple[str, str]] = (("count", "count_per_MM"), ("cumsum", "cumsum_per_MM")),
) -> DataFrame:
    """Add per-million rates for each ``(value, out)`` pair."""
    return df.withColumns({out: per_million(value, population) for value, out in columns})


def unmatched_entities(df: DataFrame, pops: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``df`` with no row in ``pops``."""
    return (
        df.select(key)
        .filter(F.col(key).isNotNull())
        .distinct()
        .join(pops.select(key), on=key, how="left_anti")
    )


def append_rows(
    spark: SparkSession, pops: DataFrame, key: str, rows: Iterable[tuple[str, int]], population: str = "population"
) -> DataFrame:
    """Append literal ``(name, population)`` rows, without de-duplication."""
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(population, T.LongType())])
    extra = spark.createDataFrame(list(rows), schema)
    return pops.select(key, population).unionByName(extra)


def subtract_population(
    pops: DataFrame, key: str, parent: str, amount: int, population: str = "population"
) -> DataFrame:
    """Subtract ``amount`` from the population of ``parent`` (a territory
    carved out of its parent)."""
    return pops.withColumn(
        population,
        F.when(F.col(key) == F.lit(parent), F.col(population) - F.lit(amount)).otherwise(F.col(population)),
    )


def latest_population(
    regions: DataFrame,
    name: str,
    population: str = "population",
    updated: str = "updated_at",
    tiebreak: str | None = None,
) -> DataFrame:
    """One row per region name: the population of its latest ``updated`` row
    (``tiebreak`` orders rows updated at the same instant)."""
    order = F.struct(updated, tiebreak) if tiebreak else F.col(updated)
    return regions.groupBy(name).agg(F.max_by(population, order).alias(population))
