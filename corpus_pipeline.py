"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage takes the documents its predecessor kept and returns those it keeps, in
the same columns; the last one returns their token ids. Stages are written as Parquet
in the shared folder, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import exact, mixing, pieces, quality, samples, simhash, tables

#: How much more often than another a source may be read.
REPETITION = 1.25


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, tables.read(spark, sf_dir, "labels"), samples.held_out(4, 2))
    return quality.accepted(docs, model)


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    return exact.without_copies(docs)


def dissimilar_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_copies(docs, shingle=3, radius=2)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources repeated towards even weights."""
    return mixing.mixture(docs, repetition=REPETITION)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and packed ``ids`` of each document."""
    return pieces.encode(docs).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("good_text", good_text),
    ("distinct_text", distinct_text),
    ("dissimilar_text", dissimilar_text),
    ("balanced_sources", balanced_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
