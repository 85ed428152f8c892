"""Exact duplicates, found by recipes of content-defined chunks.

A text is cut where its own letters say so, hence equal texts are cut alike.
Each chunk is replaced by its identifier, the SHA-256 digest of its bytes, and
two texts are equal when their ordered lists of identifiers are. Only these
lists, a few hundredths of the text, are shuffled; texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends before a space that stands between two of these letters and one of
#: those; in most European languages that is every few hundred characters.
CHUNK_END = "(?<=[bcdfghklmpvw][aeo]) (?=[bcfgmpvw])"


def normalised(text) -> F.Column:
    """``text`` with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, WHITE_SPACE, " ")


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``recipe`` (identifiers of the text's chunks in order) and
    ``text_sha256`` of each normalised text. A null text counts as empty."""
    chunks = F.split("text", CHUNK_END)
    return tables.texts(docs).select("doc_id", normalised("text").alias("text")).select(
        "doc_id",
        F.transform(chunks, lambda chunk: F.unhex(F.sha2(F.encode(chunk, "UTF-8"), 256))).alias("recipe"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"),
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the document that stands for all equal texts.

    Returns ``doc_id``, ``keep_id`` (smallest doc_id of the group), ``group_size``
    (its rows), ``kept`` and ``text_sha256``. Rows that repeat a doc_id along with
    its text count in ``group_size`` and are kept or dropped together.
    """
    found = tables.staged(recipes(docs), "exact-recipes")
    # Equal recipes meet in the map-side sums first, so a text with very many copies
    # reaches the shuffle once per task.
    groups = (
        found.groupBy("recipe")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    # Two written tables are joined, so a text with very many copies can be split.
    groups = tables.staged(groups, "exact-groups")
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.join(groups, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` less every document whose text equals that of a smaller doc_id."""
    return tables.without(docs, copy_groups(tables.told_apart(docs)).filter(~F.col("kept")))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`copy_groups` of every document."""
    return copy_groups(tables.read(spark, base_dir, "documents"))
