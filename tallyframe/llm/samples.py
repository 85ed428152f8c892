"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import tables


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is kept for measuring accuracy, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """``label`` and whole ``text`` of up to ``per_class`` documents for either value of
    ``labels[column]``. Ids in the order of a hash choose them, so a run repeats. The
    chosen ids are at most twice ``per_class`` and fit a broadcast."""
    chosen = [
        labels.filter(F.col(column) == value)
        .select("doc_id", F.lit(value).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        for value in (0, 1)
    ]
    return tables.texts(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("label", "text")
