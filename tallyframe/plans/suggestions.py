"""Suggestions for names that the population tables don't have."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.population import build_country_population, build_province_population
from tallyframe.plans.reported import staged
from tallyframe.plans.world import FEEDS
from tallyframe.sources.tables import Tables


def _words(name: str) -> Column:
    """The runs of letters and digits in a name, in lower case."""
    return F.regexp_extract_all(F.lower(F.col(name)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _letter_pairs(text: Column) -> Column:
    """All pairs of neighbouring characters, the text's two ends included."""
    marked = F.concat(F.lit("\u0002"), text, F.lit("\u0003"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substring(marked, i, F.lit(2))))


def suggested(names: DataFrame, known: DataFrame) -> DataFrame:
    """``names`` (``level``, ``raw_name`` and more) with the names of ``known`` (``level``,
    ``name``) that they may stand for, by the first of these ways that finds any:

    * ``words``: the same words in another order, case or punctuation
    * ``initials``: the first letters of its words
    * ``spelling``: the fewest edits of the sorted words, a third of the longer text at most

    A name without any has one row, with ``match`` ``none``. No name is compared with all
    others: within a third of edits, two texts share at least one pair of neighbouring
    characters, by which they are joined.
    """
    raw = names.withColumn("words", _words("raw_name"))
    raw = raw.select("*", F.array_join(F.array_sort("words"), " ").alias("sorted"), F.array_join("words", "").alias("letters"))
    own = known.select("level", F.col("name").alias("suggestion"), _words("name").alias("words")).distinct()
    own = own.select(
        "level",
        "suggestion",
        F.size("words").alias("n_words"),
        F.array_join(F.array_sort("words"), " ").alias("other"),
        F.array_join(F.transform("words", lambda word: F.substring(word, 1, 1)), "").alias("letters"),
    ).filter("n_words > 0")

    def found(pairs: DataFrame, rank: int, match: str, edits: Column) -> DataFrame:
        return pairs.select("level", "raw_name", "suggestion", F.lit(rank).alias("rank"), F.lit(match).alias("match"), edits.cast("int").alias("edits"))

    none = F.lit(None)
    words = found(raw.join(own.drop("letters").withColumnRenamed("other", "sorted"), ["level", "sorted"]), 1, "words", none)
    initials = found(raw.join(own.filter("n_words > 1"), ["level", "letters"]), 2, "initials", none)
    mine = raw.filter("sorted <> ''").select("level", "raw_name", "sorted", F.explode(_letter_pairs(F.col("sorted"))).alias("pair"))
    theirs = own.select("level", "suggestion", "other", F.explode(_letter_pairs(F.col("other"))).alias("pair"))
    alike = mine.join(theirs, ["level", "pair"]).drop("pair").distinct().withColumn("edits", F.levenshtein("sorted", "other"))
    alike = alike.filter(F.col("edits") * 3 <= F.greatest(F.length("sorted"), F.length("other")))
    every = words.unionByName(initials).unionByName(found(alike, 3, "spelling", F.col("edits")))

    order = F.struct("rank", F.coalesce("edits", F.lit(0)))
    best = every.groupBy("level", "raw_name", order.alias("order")).agg(F.collect_set(F.struct("suggestion", "match", "edits")).alias("own"))
    best = best.groupBy("level", "raw_name").agg(F.min_by("own", "order").alias("own"))
    listed = names.join(best, ["level", "raw_name"], "left").select(*names.columns, F.explode_outer("own").alias("own"))
    return listed.select(*names.columns, "own.suggestion", F.coalesce("own.match", F.lit("none")).alias("match"), "own.edits")


def alias_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A population-table name for every raw country or province name that has none."""
    t = Tables(spark, base_dir)
    sources = [("country", "country_region", table) for table in FEEDS.values()]
    sources += [("province", "province", table) for table in ("case_lines", "death_lines")]
    raw = reduce(DataFrame.unionByName, [t.read(table).select(F.lit(level).alias("level"), F.col(name).alias("raw_name")) for level, name, table in sources])
    countries = build_country_population(spark, t.population_pages).select(F.lit("country").alias("level"), F.col("country").alias("name"))
    provinces = build_province_population(t.population_pages).select(F.lit("province").alias("level"), F.col("province").alias("name"))
    known = staged(spark, "population_names", countries.unionByName(provinces).filter("name IS NOT NULL"))
    counted = raw.filter("raw_name IS NOT NULL").groupBy("level", "raw_name").agg(F.count("*").alias("n_rows"))
    unknown = staged(spark, "unknown_names", counted.join(known.withColumnRenamed("name", "raw_name"), ["level", "raw_name"], "left_anti"))
    return suggested(unknown, known).select("level", "raw_name", "suggestion", "match", "edits", "n_rows")
