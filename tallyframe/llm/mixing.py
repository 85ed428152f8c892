"""Mixing the sources of a corpus to target weights by temperature.

A source's share of the tokens is raised to an exponent between 0 and 1 and the
results are normalised: 1 keeps the corpus as it is, 0 gives every source the same
weight. The exponent that just meets a target is found by bisection.
A budget of tokens is then drawn: a source's documents are dealt to blocks, each
epoch permutes the blocks anew, and the last, partial epoch takes blocks in that
order as long as they fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tallyframe.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks that each source's documents are dealt to.
BLOCKS = 256
#: Exponents that one pass over the sources tries; each pass replaces five bisections.
TRIED = 32
PASSES = 5


def exponent(shares: DataFrame, entropy: float | None = None, repetition: float | None = None) -> float:
    """The exponent for the positive ``share`` of each source.

    With ``entropy``, the greatest at which the weights' entropy, as a part of that of
    equal weights, is no less. With ``repetition``, the least at which no source is read
    over so many times as often as another. Both entropy and repetition fall as the
    exponent rises. A target that no exponent meets gives the nearest one, 0 or 1.
    """
    if (entropy is None) == (repetition is None):
        raise ValueError("give either an entropy or a repetition limit")
    power = F.pow("share", F.col("exponent"))
    sources = shares.count()
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / TRIED
        tried = F.explode(F.array(*[F.lit(low + k * step) for k in range(TRIED + 1)])).alias("exponent")
        rows = shares.select("share", tried).groupBy("exponent").agg(
            F.sum(power).alias("total"),
            F.sum(power * F.col("exponent") * F.log("share")).alias("logs"),
            (F.max(power / F.col("share")) / F.min(power / F.col("share"))).alias("repetition"),
        )
        if entropy is not None:
            needed = entropy * math.log(max(1, sources)) - 1e-9
            below = [row.exponent for row in rows.collect() if math.log(row.total) - row.logs / row.total >= needed]
        else:
            below = [row.exponent for row in rows.collect() if row.repetition > repetition]
        if not below:
            return low
        low = max(below)
        if low >= high:
            return high
        high = min(high, low + step)
    return low if entropy is not None else high


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))


def draws(docs: DataFrame, budget: float | None = None, seed: int = 0, **target: float) -> DataFrame:
    """When each block of a source is read: ``source``, ``block``, ``weight`` of the source,
    ``epochs`` that it is read, and ``reads``, the number of each epoch that has the block
    and the block's ``place`` in it, both from 0. A reader that takes a source's blocks by
    epoch and place gets a new permutation each time. ``target`` goes to :func:`exponent`.

    Tokens are words. ``budget`` is their number to draw; None takes the least at which
    each source is read at least once, so that no document is left out. Null is a source
    like any other. A source without words is read once.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    blocks = docs.groupBy("source", _block(seed).alias("block")).agg(F.sum(words).alias("tokens"))
    blocks = tables.staged(blocks, "mixing-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("own")).filter("own > 0")
    total = sources.agg(F.sum("own")).first()[0]
    if not total:
        once = F.array(F.struct(F.lit(0).alias("epoch"), F.lit(0).alias("place")))
        return blocks.select("source", "block", F.lit(0.0).alias("weight"), F.lit(1.0).alias("epochs"), once.alias("reads"))
    shares = sources.withColumn("share", F.col("own") / total)
    power = F.pow("share", F.lit(exponent(shares, **target)))
    norm, least = shares.agg(F.sum(power), F.min(power / F.col("share"))).first()
    drawn = total * norm / least if budget is None else budget
    weight = power / norm
    weights = shares.select(F.col("source").alias("_source"), "own", weight.alias("weight"), F.round(weight * drawn / F.col("own"), 9).alias("epochs"))
    planned = blocks.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").fillna({"own": 0, "weight": 0.0, "epochs": 1.0})
    begun = planned.select("*", F.explode(F.sequence(F.lit(0), F.ceil("epochs").cast("int"))).alias("epoch"))
    permuted = W.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    left = F.col("epochs") - F.col("epoch")
    # The last epoch has the part that is left of one, and takes blocks while they fit.
    fits = (left >= 1) | ((left > 0) & (F.sum("tokens").over(permuted) <= left * F.col("own")))
    placed = begun.select("*", F.when(fits, F.struct("epoch", (F.row_number().over(permuted) - 1).alias("place"))).alias("read"))
    return placed.groupBy("source", "block").agg(
        F.first("weight").alias("weight"), F.first("epochs").alias("epochs"), F.sort_array(F.collect_list("read")).alias("reads")
    )


def _drawn(docs: DataFrame, seed: int, options: dict, columns: Callable[[DataFrame], list[Column]]) -> DataFrame:
    """``columns`` of ``docs`` joined with the draws of its blocks. These are few where
    sources are, and then no text is shuffled."""
    found = tables.staged(draws(docs, seed=seed, **options), "mixing-draws")
    return docs.join(found, docs.source.eqNullSafe(found.source) & (_block(seed) == found.block)).select(*columns(found))


def counted(docs: DataFrame, seed: int = 0, **options: float) -> DataFrame:
    """Each document with its ``source``, the source's ``weight`` and ``epochs``, how many
    ``copies`` of it are drawn, and the ``reads`` of its ``block``. Options are those of
    :func:`draws`. A null text has no words and is drawn with its block."""
    copies = lambda found: F.size(found.reads).alias("copies")
    return _drawn(docs, seed, options, lambda found: [docs.doc_id, docs.source, found.weight, found.epochs, copies(found), found.block, found.reads])


def mixture(docs: DataFrame, seed: int = 0, **options: float) -> DataFrame:
    """``docs`` with each row as often as it is drawn. Options are those of :func:`draws`."""
    names = docs.columns
    rows = _drawn(
        docs, seed, options, lambda found: [F.struct(*(docs[name] for name in names)).alias("row"), F.explode(found.reads)]
    )
    return rows.select("row.*")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draws of every document for the most even mixture that reads no source over twice
    as often as another and leaves none out."""
    return counted(tables.read(spark, base_dir, "documents"), repetition=2.0)
