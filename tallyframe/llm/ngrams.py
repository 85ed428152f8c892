"""Log-probability of texts under an interpolated modified Kneser-Ney n-gram model.

Spark counts the words, then the n-grams, and writes both as sorted hash arrays: files
of 64-bit keys in order, with one more file for each value. The workers that score
texts map these files into memory and search them, so a model may be larger than the
memory of a worker, whose workers all share one copy. Nothing is left out of the model.

A text is a sequence of words, runs without ASCII white space with A-Z in lower case,
followed by an end token. The arrays lie in the shared folder. Where that isn't a file
system that workers can map, as a mounted one is, they read the arrays instead.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import samples, tables
from tallyframe.session import scratch_dir

#: Hashes that stand for the token before a text and the one behind it. Words hold no
#: white space, so no word is hashed as these are.
BEGIN, END = pd.util.hash_array(np.array(["\n", " "], object), categorize=False).view(np.int64)
#: Bytes of texts that are cut into words together.
SLICE_BYTES = 16 << 20
#: The files' type for each Spark type.
KINDS = {"bigint": "<i8", "float": "<f4"}


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``SLICE_BYTES``, with the place of their first text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).cumsum()
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES)))
        yield start, texts.slice(start, stop - start)
        start = stop


class Tokens:
    """The tokens of some texts: ``codes`` into the hashes of ``distinct`` ones. Each text
    has ``order - 1`` begin tokens, its words and an end token; ``at`` are the places of
    the latter two and ``text`` the number of the text they belong to."""

    def __init__(self, texts: pa.Array, order: int):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
        real = pc.greater(pc.binary_length(words), 0)
        coded, owner = words.filter(real).dictionary_encode(), owner.filter(real).to_numpy()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)
        self.distinct = np.concatenate([[BEGIN, END], hashes])
        ends = (np.bincount(owner, minlength=len(texts)) + order).cumsum() - 1
        self.codes = np.zeros(ends[-1] + 1, np.int64)
        self.codes[np.arange(len(owner)) + owner * order + order - 1] = coded.indices.to_numpy() + 2
        self.codes[ends] = 1
        self.at = np.flatnonzero(self.codes)
        self.text = np.searchsorted(ends, self.at)

    def grams(self, places: np.ndarray, order: int) -> list[np.ndarray]:
        """For each word and end token the places of the ``order - 1`` tokens before it
        and its own, given those of ``distinct``; an unknown word's is -1, that of the
        begin token -2."""
        places[0] = -2
        tokens = places[self.codes]
        return [tokens[self.at - back] for back in range(order - 1, -1, -1)]


def row_hash(columns: list[np.ndarray]) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for rows of 64-bit integers: XXH64 of each value,
    seeded by the hash of those before it, from 42."""
    one, two, three, four, five = map(np.uint64, (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
    ))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    found = np.full(len(columns[0]), 42, np.uint64)
    for column in columns:
        found = found + five + np.uint64(8) ^ turned(column.astype(np.int64).view(np.uint64) * two, 31) * one
        found = turned(found, 27) * one + four
        found = (found ^ found >> np.uint64(33)) * two
        found = (found ^ found >> np.uint64(29)) * three
        found ^= found >> np.uint64(32)
    return found.view(np.int64)


@dataclass
class HashArrays:
    """A table of distinct 64-bit keys in order, held in files; each part is the stem of
    its files' names, its first key and its number of keys."""

    folder: str
    kinds: dict[str, str]
    parts: list[tuple[str, int, int]]

    def __len__(self) -> int:
        return sum(n for _, _, n in self.parts)

    def opened(self) -> HashArrays:
        """With all files mapped into memory."""
        system, folder = fs.FileSystem.from_uri(self.folder)
        mapped = isinstance(system, fs.LocalFileSystem)

        def values(stem: str, name: str) -> np.ndarray:
            path = f"{folder}/{stem}.{name}"
            data = pa.memory_map(path) if mapped else system.open_input_file(path)
            return np.frombuffer(data.read_buffer(), self.kinds[name])

        self.arrays = [{name: values(stem, name) for name in self.kinds} for stem, _, _ in self.parts]
        return self

    def find(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        """The place of each key in the whole table, -1 where there is none, and its
        value of each name, 0 where there is none."""
        order = np.argsort(keys)
        keys = keys[order]
        place, found = np.full(len(keys), -1), [np.zeros(len(keys), self.kinds[name]) for name in names]
        cuts = np.searchsorted(keys, [first for _, first, _ in self.parts])
        before = 0
        for own, start, stop, (_, _, size) in zip(self.arrays, cuts, [*cuts[1:], len(keys)], self.parts):
            at = np.searchsorted(own["key"], keys[start:stop]).clip(max=size - 1)
            hit = own["key"][at] == keys[start:stop]
            to, at = order[start:stop][hit], at[hit]
            place[to] = before + at
            for name, values in zip(names, found):
                values[to] = own[name][at]
            before += size
        return [place, *found]


def hash_arrays(rows: DataFrame, purpose: str) -> HashArrays:
    """Write ``rows`` (``key``, distinct, and values) as sorted hash arrays. A task that is
    repeated writes files of its own, and only those of finished tasks are used."""
    folder = scratch_dir(rows.sparkSession, purpose)
    kinds = {name: KINDS[kind] for name, kind in rows.dtypes}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        stem, first, n, files = uuid.uuid4().hex, None, 0, {}
        for batch in batches:
            if not len(batch):
                continue
            if first is None:
                system.create_dir(path)
                first = batch["key"][0].as_py()
                files = {name: system.open_output_stream(f"{path}/{stem}.{name}") for name in kinds}
            for name, file in files.items():
                file.write(batch[name].to_numpy().astype(kinds[name]).tobytes())
            n += len(batch)
        for file in files.values():
            file.close()
        if n:
            yield pa.RecordBatch.from_pydict({"stem": [stem], "first": [first], "n": [n]})

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    parts = ordered.mapInArrow(write, "stem string, first long, n long").collect()
    return HashArrays(folder, kinds, sorted(map(tuple, parts), key=lambda part: part[1]))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``key``, the hash of a word or end token, and its number ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch["text"]):
                tokens = Tokens(texts, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.distinct[1:]), pa.array(np.bincount(tokens.codes, minlength=len(tokens.distinct))[1:])], ["key", "n"]
                )

    return tables.texts(docs).select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _gram_counts(docs: DataFrame, words: HashArrays, order: int) -> DataFrame:
    """Columns ``w1`` to ``w<order>``, places of tokens in ``words`` (begin token: -2), and
    the number ``n`` of such n-grams. Equal ones of a batch meet before the shuffle."""
    names = [f"w{i}" for i in range(1, order + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.opened()
        for batch in batches:
            for _, texts in _slices(batch["text"]):
                tokens = Tokens(texts, order)
                grams = tokens.grams(known.find(tokens.distinct)[0], order)
                _, at, n = np.unique(row_hash(grams), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(ids[at]) for ids in grams), pa.array(n)], [*names, "n"])

    rows = tables.texts(docs).select("text").mapInArrow(run, ", ".join(f"{name} long" for name in [*names, "n"]))
    return rows.groupBy(*names).agg(F.sum("n").alias("n"))


def discounts(grams: DataFrame) -> list[float]:
    """What to take off counts of 0, 1, 2 and more, estimated from how many n-grams have
    the counts 1 to 4. Where they are too few to tell, 0.5, 1 and 1.5 are taken off."""
    of = {row["n"]: row["count"] for row in grams.filter("n <= 4").groupBy("n").count().collect()}
    rare = [of.get(n, 0) for n in range(5)]
    off = [0.0]
    for n in (1, 2, 3):
        share = rare[1] / (rare[1] + 2 * rare[2]) if rare[1] else 0
        value = n - (n + 1) * share * rare[n + 1] / rare[n] if rare[n] and rare[n + 1] else 0
        off.append(value if 0 < value < n else n / 2)
    return off


@dataclass
class Model:
    """``words`` has the count of each token; ``levels`` has, from single words up, the
    sorted n-grams, their contexts and the discounts of their counts."""

    order: int
    words: HashArrays
    total: int
    levels: list[tuple[HashArrays, HashArrays, list[float]]]

    def opened(self) -> Model:
        for table in (self.words, *(table for level in self.levels for table in level[:2])):
            table.opened()
        return self

    def probabilities(self, grams: list[np.ndarray]) -> np.ndarray:
        """Probability of the last token of each n-gram (columns of places in ``words``)
        after the others. A token that the model doesn't know is one more word of it."""
        found = np.full(len(grams[0]), 1 / (len(self.words) + 1))
        for size, (table, contexts, off) in enumerate(self.levels, 1):
            own = grams[-size:]
            context = own[:-1] or [np.zeros(len(found), np.int64)]
            _, total, left = contexts.find(row_hash(context), "total", "left")
            n = table.find(row_hash(own), "n")[1].astype(float)
            n -= np.array(off)[np.minimum(n, 3).astype(int)]
            found = np.where(total > 0, n / np.maximum(total, 1) + left * found, found)
        return found


def fit(docs: DataFrame, order: int = 2) -> Model:
    """The model of all ``docs`` (``text``; null counts as empty, repeated rows repeat
    their counts). n-grams of the highest order keep their counts; a shorter one counts
    the different tokens found before it."""
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    counted = tables.staged(_word_counts(docs), "ngram-words")
    words = hash_arrays(counted, "ngram-word-arrays")
    total = counted.agg(F.sum("n")).first()[0] or 0
    grams, levels = _gram_counts(docs, words, order), []
    for size in range(order, 0, -1):
        grams = tables.staged(grams, f"ngrams-{size}")
        off = discounts(grams)
        own = [f"w{i}" for i in range(order - size + 1, order + 1)]
        taken = F.element_at(F.array(*map(F.lit, off[1:])), F.least("n", F.lit(3)).cast("int"))
        contexts = (
            grams.groupBy(F.xxhash64(*(own[:-1] or [F.lit(0).cast("long")])).alias("key"))
            .agg(F.sum("n").alias("total"), F.sum(taken).alias("taken"))
            .select("key", F.col("total").cast("float"), (F.col("taken") / F.col("total")).cast("float").alias("left"))
        )
        contexts = hash_arrays(contexts, f"ngram-contexts-{size}")
        table = hash_arrays(grams.select(F.xxhash64(*own).alias("key"), F.col("n").cast("float")), f"ngram-arrays-{size}")
        levels.insert(0, (table, contexts, off))
        grams = grams.groupBy(*own[1:]).agg(F.count("*").alias("n")) if size > 1 else None
    return Model(order, words, total, levels)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_tokens`` (words and the end token),
    ``n_known`` of them that the model has seen, ``train_tokens`` it was fitted on,
    ``base_score`` by single words with half a count added to each, and ``score`` by the
    model, both as log10 of the text's probability. An empty text is an end token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.opened()
        whole = math.log10(model.total + 0.5 * (len(model.words) + 1))
        for batch in batches:
            for start, texts in _slices(batch["text"]):
                tokens = Tokens(texts, model.order)
                places, n = known.words.find(tokens.distinct, "n")
                log = np.log10(known.probabilities(tokens.grams(places, model.order)))
                each = n[tokens.codes[tokens.at]]
                sums = [np.bincount(tokens.text, x, len(texts)) for x in (None, each > 0, np.log10(each + 0.5) - whole, log)]
                columns = [*(pa.array(x.astype(np.int64)) for x in sums[:2]), *map(pa.array, sums[2:])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = tables.texts(docs).mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document by a model of four fifths of them. ``held_out`` names the
    others, on which models can be compared."""
    docs = tables.read(spark, base_dir, "documents")
    held_out = samples.held_out(5, 1)
    model = fit(docs.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
