"""Licence and rights notices in whole texts, by ordered signature rules.

Most texts hold none of the rules' keywords and are only searched for these. In the
others each word that starts a signature is looked at with the words behind it, the
first matching rule gives a detection, and one that lies within another detection
is dropped. All of it happens within a row, with Spark's own functions: no row moves.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.signatures import LONGEST, rules

#: What separates words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Each signature holds one of these.
KEYWORDS = (
    r"(?i)licen[cs]|rights|copyright|permi|gpl|public|cc0|redistribution|neither the name|bsd|mpl"
    r"|unauthori[sz]ed|commons|proprietary|free for|attribution|unencumbered|cc[^0-9a-z\x80-\x{10FFFF}]+by"
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE = "array<struct<start:string,pattern:string,label:string,confidence:double,base:boolean>>"


def _rules() -> Column:
    return F.from_json(F.lit(json.dumps([rule._asdict() for rule in rules()])), RULE)


def _detections(words: Column) -> Column:
    """Where signatures start: place, words spanned, and the rule, base phrases apart from others."""
    starts = F.lit(sorted({rule.start for rule in rules()}))
    places = F.array_compact(F.transform(words, lambda word, at: F.when(F.array_contains(starts, word), at)))

    def at(place: Column) -> Column:
        ahead = F.array_join(F.slice(words, place + 1, LONGEST), " ")
        matching = F.filter(_rules(), lambda rule: (rule.start == words[place]) & F.regexp_like(ahead, rule.pattern))
        own = F.slice(F.filter(matching, lambda rule: ~rule.base), 1, 1)
        return F.transform(
            F.concat(F.filter(matching, lambda rule: rule.base), own),
            lambda rule: F.struct(
                place.alias("start"),
                (place + F.size(F.split(F.regexp_substr(ahead, rule.pattern), " "))).alias("stop"),
                rule.label.alias("label"),
                rule.confidence.alias("confidence"),
                rule.base.alias("base"),
            ),
        )

    return F.flatten(F.transform(places, at))


def _outermost(found: Column) -> Column:
    """Detections that lie within no longer one. One that holds another starts at most
    ``LONGEST`` words before it, and two at most start at a word."""
    def outer(one: Column, at: Column) -> Column:
        near = F.slice(found, F.greatest(at - 2 * LONGEST, F.lit(0)) + 1, 2 * LONGEST + 2)
        return ~F.exists(near, lambda other: (other.start <= one.start) & (other.stop >= one.stop) & (other.stop - other.start > one.stop - one.start))

    return F.filter(found, outer)


def detections(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` of each whole text.

    ``found`` lists detections in order of their places: ``start`` and ``stop`` in
    words from 0, ``label``, ``confidence`` and whether a ``base`` phrase made it.
    Base phrases always stay. A null or empty text has no words and finds nothing.
    """
    text = F.col("text")
    words = F.split(F.trim(F.translate(F.regexp_replace(text, BETWEEN, " "), UPPER, LOWER)), " ")
    rows = tables.texts(docs).select(
        "doc_id",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(KEYWORDS), words).alias("words"),
    )
    rows = rows.withColumn("found", _detections(F.col("words")))
    found = F.coalesce("found", F.array().cast(rows.schema["found"].dataType))
    kept = F.concat(F.filter(found, lambda one: one.base), _outermost(F.filter(found, lambda one: ~one.base)))
    return rows.select("doc_id", "n_words", F.array_sort(kept).alias("found"))


def summary(found: DataFrame) -> DataFrame:
    """Base phrases, labels and score of each row of :func:`detections`; the score is
    the greatest confidence, 0 without a detection."""
    base = F.filter("found", lambda one: one.base)
    labels = lambda some: F.array_join(F.array_sort(F.array_distinct(some.label)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base.start).cast("long").alias("first_word"),
        F.array_max(base.start).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.col("found").confidence), F.lit(0.0)).alias("score"),
    )


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`summary` of every document."""
    return summary(detections(tables.read(spark, base_dir, "documents")))
