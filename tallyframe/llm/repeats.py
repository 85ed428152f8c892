"""Removal of long byte strings that the corpus holds already.

A string of ``LENGTH`` bytes (a window) is repeated if it also starts earlier: in a
smaller doc_id, or before it in the same document. Sorting every window of a corpus would
move each of its bytes a hundred times, so only windows that can recur are sorted. Every
window is tied to the least hash among the ``GRAM``-byte strings in it, its anchor; equal
windows have equal anchors. Neighbouring windows with an anchor in one place form a unit. Units whose
anchor is found in one document only are done with. Equal units, as inside a repeated
passage, are settled by a minimum aggregate, which combines before the shuffle however
often a passage recurs. The rest, at the edges of passages, go through the deep-shallow
sort of ``suffixes``, in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import suffixes, tables

LENGTH, GRAM = 100, 32
#: Bytes hashed at a time, so that the arrays stay in a processor's cache, and bytes of
#: documents whose hashes are held together.
PIECE, BLOCK = 1 << 15, 1 << 20
#: Units that are sorted together.
GROUP = 20_000

_STEP = 0x9E3779B97F4A7C15


def _powers(step: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(PIECE + LENGTH, step, np.uint64)))


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and anchor of every window that starts in ``data``: differences of the running
    sum of a polynomial whose terms are eight bytes each. The last 16 bits of an anchor are
    its place, so that a phrase repeated back to back has an anchor for each time."""
    n = max(len(data) - LENGTH + 1, 0)
    window, anchor = np.empty(n, np.uint64), np.empty(n, np.uint64)
    reach = LENGTH - GRAM + 1
    for low in range(0, n, PIECE):
        part = np.ascontiguousarray(data[low : low + PIECE + LENGTH - 1])
        terms = _mixed(np.ndarray((len(part) - 7,), "<u8", part, strides=(1,)).astype(np.uint64) * np.uint64(_STEP))
        sums = np.append(np.uint64(0), np.cumsum(terms * _UP[: len(terms)]))
        own, grams = len(part) - LENGTH + 1, len(part) - GRAM + 1
        window[low : low + own] = _mixed((sums[LENGTH - 7 :][:own] - sums[:own]) * _DOWN[:own])
        least, span = _mixed((sums[GRAM - 7 :][:grams] - sums[:grams]) * _DOWN[:grams]), 1
        least = (least & ~np.uint64(0xFFFF)) | np.arange(grams, dtype=np.uint64)
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        anchor[low : low + own] = np.minimum(least[:own], least[reach - span :][:own])
    return window, anchor


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column and where each text begins; the end comes last."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), ends


def _ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges of ``n`` numbers from ``start`` on."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


def _runs(at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of successive numbers ``at`` with one owner."""
    first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(owner) != 0))[: len(at)])
    return first, np.diff(np.append(first, len(at)))


def _units(data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, anchor, hash of all bytes, first window and number of windows of each unit
    of the texts that begin at ``begin``, and the same of runs of windows that start
    earlier in their own text. Those have no anchor."""
    window, anchor = hashes(data)
    size = np.maximum(np.diff(begin) - LENGTH + 1, 0)
    at, owner = _ranges(begin[:-1], size), np.repeat(np.arange(len(size)), size)
    own = anchor[at]
    first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1]))[: len(at)])
    n = np.diff(np.append(first, len(at)))
    doc, start, key = owner[first], at[first], own[first] >> np.uint64(16)
    whole = _mixed(window[start] * np.uint64(_STEP) + window[start + n - 1] + n.astype(np.uint64))

    order = np.lexsort((key, doc))
    same = np.append(False, (np.diff(doc[order]) == 0) & (key[order][1:] == key[order][:-1]))
    again = np.sort(order[same | np.append(same[1:], False)[: len(same)]])
    places, holder = _ranges(start[again], n[again]), np.repeat(doc[again], n[again])
    order = np.lexsort((places, window[places], holder))
    equal = (np.diff(holder[order]) == 0) & (np.diff(window[places[order]]) == 0)
    later = np.sort(order[1:][equal])
    run, long = _runs(places[later], holder[later])
    later = later[run]
    none = np.zeros(len(run), np.uint64)
    columns = zip((doc, key, whole, start, n), (holder[later], none, none, places[later], long))
    doc, key, whole, start, n = (np.concatenate(pair) for pair in columns)
    return doc, key, whole, start - begin[doc], n, np.arange(len(doc)) >= len(doc) - len(run)


def units(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (of the text), ``anchor``, ``unit`` (hash of its bytes),
    ``start`` and ``n`` windows. Rows without an anchor are repeats within a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begin = _bytes(batch["text"])
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(begin, begin[low] + BLOCK, "right")) - 1)
                own = begin[low : high + 1]
                doc, anchor, unit, start, n, within = _units(data[own[0] : own[-1]], own - own[0])
                rows = pa.array(doc + low)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(rows),
                        batch["digest"].take(rows),
                        pa.array(anchor.view(np.int64), mask=within),
                        pa.array(unit.view(np.int64)),
                        pa.array(start),
                        pa.array(n.astype(np.int32)),
                    ],
                    ["doc_id", "digest", "anchor", "unit", "start", "n"],
                )
                low = high

    return _identified(docs).mapInArrow(run, "doc_id long, digest long, anchor long, unit long, start long, n int")


def _identified(docs: DataFrame) -> DataFrame:
    """Texts with a digest, which tells apart texts that share a doc_id."""
    return tables.texts(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), "text")


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Each text with the list of its ``places``."""
    columns = [name for name in places.columns if name not in ("doc_id", "digest")]
    own = places.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of")).agg(F.collect_list(F.struct(*columns)).alias("places"))
    return _identified(docs).join(own, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), how).drop("id", "of")


def _strings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes of the units at ``places``, with the sort group of each."""
    found = _with_places(docs, places, "inner").select("doc_id", "digest", F.encode("text", "UTF-8").alias("bytes"), F.explode("places").alias("place"))
    return found.select(
        "doc_id", "digest", "place.*", F.substring("bytes", F.col("place.start").cast("int") + 1, F.col("place.n") + LENGTH - 1).alias("bytes")
    )


def _sorted_group(table: pa.Table) -> pa.Table:
    """Runs of windows of a sort group that a smaller doc_id of the group holds too, and
    the windows first held here, as ``string``, if other groups can hold them."""
    table = table.combine_chunks()
    data, begin = _bytes(table["bytes"].combine_chunks() if table["bytes"].num_chunks != 1 else table["bytes"].chunk(0))
    n = table["n"].to_numpy().astype(np.int64)
    at, row = _ranges(begin[:-1], n), np.repeat(np.arange(len(n)), n)
    ranks = suffixes.ranks(data, at, LENGTH)
    doc = table["doc_id"].to_numpy()[row]
    least = np.full(len(at), np.iinfo(np.int64).max)
    np.minimum.at(least, ranks, doc)
    later = np.flatnonzero(doc > least[ranks])
    first, long = _runs(at[later], row[later])
    later = later[first]
    split = np.flatnonzero((doc == least[ranks]) & table["split"].to_numpy()[row])
    strings = [None] * len(later) + [data[x : x + LENGTH].tobytes() for x in at[split]]
    which = np.concatenate([later, split])
    rows = pa.array(row[which])
    start = table["start"].to_numpy()[row[which]] + at[which] - begin[row[which]]
    count = np.append(long, np.ones(len(split), np.int64)).astype(np.int32)
    columns = table["doc_id"].take(rows), table["digest"].take(rows), pa.array(start), pa.array(count), pa.array(strings, pa.binary())
    return pa.table(columns, ["doc_id", "digest", "start", "n", "string"])


def _sorted_windows(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Runs of windows of ``places`` that smaller doc_ids hold too. An anchor with more
    units than a group takes is dealt over several; their windows meet once more."""
    groups = places.count() // GROUP + 1
    share = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("kinds") / GROUP))
    places = places.select(
        "doc_id", "digest", "start", "n", (F.col("kinds") > GROUP).alias("split"), F.pmod(F.xxhash64("anchor", share), F.lit(groups)).alias("group")
    )
    found = _strings(docs, places).groupBy("group").applyInArrow(_sorted_group, "doc_id long, digest long, start long, n int, string binary")
    found = tables.staged(found, "repeat-windows")
    open_ = found.filter("string IS NOT NULL")
    first = open_.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first != last")
    later = open_.join(tables.staged(first, "repeat-first-windows"), "string").filter("doc_id > first")
    columns = "doc_id", "digest", "start", "n"
    return found.filter("string IS NULL").select(*columns).union(later.select(*columns))


def repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``start`` and ``n`` of all runs of windows that start earlier."""
    columns = "doc_id", "digest", "start", "n"
    found = tables.staged(units(docs), "repeat-units")
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("anchor IS NOT NULL AND low != high")
    shared = tables.staged(found.join(tables.staged(shared.select("anchor"), "repeat-anchors"), "anchor"), "repeat-shared-units")
    first = shared.groupBy("anchor", "unit").agg(F.min("doc_id").alias("first"))
    kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds"))
    # Written tables are joined as they are, so that Spark can split a frequent unit.
    first = tables.staged(first.join(kinds, "anchor"), "repeat-first-units")
    settled = tables.staged(shared.join(first, ["anchor", "unit"]), "repeat-settled-units")
    return (
        found.filter("anchor IS NULL").select(*columns)
        .union(settled.filter("doc_id > first").select(*columns))
        .union(_sorted_windows(docs, settled.filter("doc_id = first AND kinds > 1")))
    )


def spans(size: int, runs: list[dict]) -> list[list[int]]:
    """Start and stop of each maximal run of bytes that the windows of ``runs`` cover."""
    found: list[list[int]] = []
    for start, n in sorted((run["start"], run["n"]) for run in runs):
        stop = min(start + n + LENGTH - 1, size)
        if found and start <= found[-1][1]:
            found[-1][1] = max(found[-1][1], stop)
        else:
            found.append([start, stop])
    return found


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (start and stop in bytes) and the
    bytes ``kept`` of each document. Texts under ``LENGTH`` bytes, empty and null ones
    lose nothing, nor do rows without a doc_id lose what other rows hold. A cut can fall
    within a character, so ``kept`` is binary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch["text"], batch["places"]):
                data = text.as_py().encode()
                gone = spans(len(data), own.as_py() or [])
                inner = [0, *(x for span in gone for x in span), len(data)]
                rows.append((len(data), gone, b"".join(data[a:b] for a, b in zip(inner[::2], inner[1::2]))))
            columns = list(zip(*rows)) or [[]] * 3
            kinds = pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, kind) for x, kind in zip(columns, kinds))], ["doc_id", "n_bytes", "spans", "kept"]
            )

    return _with_places(docs, repeats(docs), "left").mapInArrow(run, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")


def removed_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is repeated, with a digest of what is kept."""
    return without_repeats(tables.read(spark, base_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
