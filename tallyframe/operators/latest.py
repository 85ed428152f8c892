"""Latest-version selection and exact de-duplication.

Line lists and feeds carry repeats and revisions. "Latest version per key" is
an aggregate, not a sort: ``max_by`` keeps one candidate per key in each
partition before the shuffle (map-side combine), so repeated keys shrink the
exchange instead of growing it.

Wide rows cost most to move. ``split_repeated`` finds by their keys alone the rows
that have no other to be compared with; these stay where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the filter of repeated keys, which is sent to every executor. It
#: grows no further, however many keys there are.
FILTER_WORDS = 1 << 20


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``keys`` occur once, and the others. NULLs compare equal.

    Repeated keys are marked in a Bloom filter, three bits of one word each. It misses
    none, but takes a few single rows for repeated ones, so the second part may hold
    those too. ``df`` is read three times, the first time for its keys only.
    """
    keyed = df.withColumn("_key", F.xxhash64(*keys))
    word = F.col("_key").bitwiseAND(F.lit(FILTER_WORDS - 1))
    bits = F.expr(" | ".join(f"shiftleft(1L, CAST(shiftright(_key, {at}) & 63 AS INT))" for at in (20, 26, 32)))
    repeated = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_marks"))
    marked = keyed.withColumns({"_word": word, "_bits": bits}).join(F.broadcast(marks), "_word", "left")
    may_repeat = F.coalesce(F.col("_marks").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return marked.filter(~may_repeat).select(*df.columns), marked.filter(may_repeat).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Columns and their order are kept. Rows that tie on ``order`` must be
    interchangeable for the result to be deterministic; put enough columns
    in ``order`` to make that so.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordering).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in rest]).select(*df.columns)


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """``latest_per_key`` for wide rows of which most have a key of their own."""
    single, repeated = split_repeated(df, keys)
    return single.unionByName(latest_per_key(repeated, keys, order))


def distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows equal in every column (NULLs compare equal). Only rows that share
    ``keys``, any columns in which few different rows are equal, are moved and compared."""
    single, repeated = split_repeated(df, keys)
    return single.unionByName(repeated.dropDuplicates())
