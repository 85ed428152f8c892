"""Near-duplicate documents by SimHash fingerprints and covering masks.

Every bit position gets a non-zero vector of ``radius + 1`` bits, and every such
vector also names a mask: the positions whose vector has an odd number of bits
in common with it. Up to ``radius`` differing positions always leave a mask that
has none of them, so each pair within the radius agrees on a whole mask and
meets in its table. No pair is missed, whatever the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.components import connected

BITS = 64
SEED = 42
#: Shingles whose hashes are held at once, which bounds the memory for a long text.
BLOCK = 1 << 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, last, BLOCK):
        stop = min(last, start + BLOCK)
        runs = zip(*(words[start + k : stop + k] for k in range(min(shingle, len(words)))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)), "<u8", stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((fingerprint(text.as_py(), shingle) for text in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tables.texts(docs).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks of which any two fingerprints within ``radius`` bits agree on one."""
    vectors = range(1, 2 ** (radius + 1))
    own = [vectors[position % len(vectors)] for position in range(BITS)]
    return [sum(1 << position for position in range(BITS) if (own[position] & mask).bit_count() % 2) for mask in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(nodes: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all ``nodes`` (``node``, distinct ``fingerprint``)
    within ``radius`` bits of each other. The radius is 0 or 2; another raises an error,
    as pairs that single changed bits join are two bits apart at most.

    In each mask's table only fingerprints that share their masked bits go on. They
    can differ in the other positions alone. Two of them are within two bits exactly
    when a single changed bit each, or none, makes them equal, so each is tied to the
    smallest node that has such a variant in common with it. At most 65 fingerprints
    have one variant in common; no group is expanded into pairs.
    """
    if radius not in (0, 2):
        raise ValueError(f"radius must be 0 or 2, not {radius}")
    found = []
    for mask in covering_masks(radius):
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
        free = [_signed(1 << position) for position in range(BITS) if not mask >> position & 1]
        found.append(nodes.select("node", "fingerprint", F.struct(F.lit(_signed(mask)).alias("mask"), key.alias("bits")).alias("key"), F.array(*map(F.lit, [0, *free] if radius > 0 else [0])).alias("free")))
    rows = reduce(DataFrame.union, found)
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    variants = rows.join(shared, "key", "left_semi").select("node", "fingerprint", F.explode("free").alias("bit"))
    return (
        variants.select("node", F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("variant"))
        .groupBy("variant")
        .agg(F.collect_set("node").alias("nodes"))
        .filter(F.size("nodes") > 1)
        .select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b"))
        .filter("a != b")
    )


def near_groups(found: DataFrame, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``found``
    (``doc_id``, ``fingerprint``): the smallest doc_id that a chain of fingerprints,
    each within ``radius`` bits of the next, leads to. Equal fingerprints are linked
    whatever their number, those of empty texts too."""
    nodes = tables.staged(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    groups = connected(links(nodes, radius), "a", "b")
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(tables.staged(named, "simhash-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group alone."""
    found = near_groups(tables.staged(fingerprints(tables.told_apart(docs), shingle), "simhash"), radius)
    return tables.without(docs, found.filter("doc_id != component_id"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate group of every document."""
    found = tables.staged(fingerprints(tables.read(spark, base_dir, "documents")), "simhash")
    return near_groups(found).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
