"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only documents carry labels. A sentence's chance of being toxic follows from its
words, and a document is toxic unless all its sentences are harmless (noisy-or).
Fitting this to the documents' labels finds the offending sentences on its own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import samples, tables

#: Labelled documents of either class that a model is fitted on.
SAMPLE = 2000
#: Bytes of their features, for either class, that reach the driver. No document has more
#: than a twentieth of them.
SAMPLE_BYTES = 64 << 20
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
WORD = re.compile(r"\w+")
SLOTS = 1 << 18
#: Stems stand for words a sample holds in few of their forms.
STEMS = (4, 5, 6, 7)
#: Standard errors by which a feature's share of toxic documents must differ from that
#: of others; the sum over a sentence's many other words would be noise.
TELLING = 4.0
#: Words a task keeps with their weights, which bounds its memory.
TABLE_WORDS = 500_000


def slots(word: str) -> list[int]:
    """Feature numbers of a lower-case word: its own and those of its stems."""
    return [zlib.crc32(x.encode()) % SLOTS for x in (word, *(f"{word[:n]}-" for n in STEMS if len(word) > n))]


def sentences(text: str) -> list[tuple[int, int, set[str]]]:
    """Start, end and distinct words of each sentence that has words."""
    found = ((m.start(), m.end(), set(WORD.findall(m[0].lower()))) for m in SENTENCE.finditer(text))
    return [x for x in found if x[2]]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each sampled document and how many belong to each of its sentences."""
    for batch in batches:
        rows = [[[s for w in words for s in slots(w)] for _, _, words in sentences(t.as_py())] for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["label"],
                pa.array([np.array([s for own in row for s in own], "<i4").tobytes() for row in rows]),
                pa.array([np.array([len(own) for own in row], "<i4").tobytes() for row in rows]),
            ],
            ["label", "slots", "sizes"],
        )


def _telling(per_document: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which features are clearly more, or less, frequent in toxic documents than in others."""
    met = [
        np.bincount(np.concatenate([np.unique(x) for x, own in zip(per_document, toxic) if own == kind]), minlength=SLOTS)
        for kind in (True, False)
    ]
    sizes = np.array([toxic.sum(), (~toxic).sum()])
    share = (met[0] + met[1]) / len(toxic)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / sizes).sum())
    return np.abs(met[0] / sizes[0] - met[1] / sizes[1]) > TELLING * error


class Model:
    """Weights of words for a sentence's log-odds of being toxic."""

    def __init__(self, bias: float, weights: np.ndarray):
        self.bias, self.weights = bias, weights
        self.words: dict[str, float] = {}

    @classmethod
    def fit(cls, rows: list, steps: int = 100, rate: float = 0.1, decay: float = 1e-4) -> Model:
        """Minimise the documents' cross-entropy under noisy-or with Adam."""
        rows = [row for row in rows if row.sizes]
        if len({row.label for row in rows}) < 2:
            return cls(-20.0, np.zeros(SLOTS, np.float32))
        per_document = [np.frombuffer(row.slots, "<i4") for row in rows]
        sizes = [np.frombuffer(row.sizes, "<i4") for row in rows]
        toxic = np.array([row.label for row in rows]) == 1
        known = _telling(per_document, toxic)
        place = np.where(known, np.cumsum(known) - 1, known.sum())  # all others share a slot that is left out
        feature = place[np.concatenate(per_document)]
        sentence = np.repeat(np.arange(sum(map(len, sizes))), np.concatenate(sizes))
        document = np.repeat(np.arange(len(rows)), [len(x) for x in sizes])
        kept = feature < known.sum()
        feature, sentence = feature[kept], sentence[kept]
        theta, m, v = np.zeros(known.sum() + 1), 0.0, 0.0
        theta[-1] = -4.0
        for step in range(1, steps + 1):
            odds = theta[-1] + np.bincount(sentence, theta[feature], len(document))
            chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            harmless = np.exp(np.bincount(document, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(rows)))
            pull = np.where(toxic, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)[document] * chance
            slope = np.append(np.bincount(feature, pull[sentence], len(theta) - 1), pull.sum()) / len(rows)
            slope[:-1] += decay * theta[:-1]
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(SLOTS, np.float32)
        weights[known] = theta[:-1]
        return cls(float(theta[-1]), weights)

    def odds(self, words: set[str]) -> float:
        table = self.words
        new = [word for word in words if word not in table]
        if len(table) > TABLE_WORDS:
            table.clear()
            new = words
        for word in new:
            table[word] = float(self.weights[slots(word)].sum())
        return self.bias + sum(map(table.__getitem__, words))

    def score(self, text: str) -> tuple[float, list[dict]]:
        """A document's chance of being toxic and its offending sentences."""
        harmless, offending = 0.0, []
        for start, stop, words in sentences(text):
            chance = 1 / (1 + np.exp(-min(max(self.odds(words), -30.0), 30.0)))
            harmless += np.log1p(-min(chance, 1 - 1e-12))
            if chance >= 0.5:
                offending.append({"start": start, "stop": stop, "score": float(chance)})
        return float(-np.expm1(harmless)), offending


def bounded(bags: DataFrame, most: int) -> DataFrame:
    """Documents of ``bags`` whose features take ``most`` bytes at most for either label.
    None has more than a twentieth of these; the order of a hash chooses among them."""
    size = F.octet_length("slots") + F.octet_length("sizes")
    order = Window.partitionBy("label").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = bags.withColumn("key", F.xxhash64("slots", "sizes"))
    sizes = keyed.select("label", "key", size.alias("size")).filter(F.col("size") <= most // 20).distinct()
    return keyed.join(sizes.withColumn("sum", F.sum("size").over(order)).filter(F.col("sum") <= most), ["label", "key"], "left_semi")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE, most: int = SAMPLE_BYTES) -> Model:
    """A model of ``labels.toxic`` from at most ``per_class`` documents of either class
    and ``most`` bytes of their features. Without both classes every text scores about 0."""
    bags = samples.labelled(docs, labels, "toxic", per_class).mapInArrow(_bags, "label int, slots binary, sizes binary")
    return Model.fit(bounded(tables.staged(bags, "toxicity-sample"), most).collect())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` of each whole text and its ``offending`` sentences, as
    character offsets with scores. A null or empty text scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            found = [own.score(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.list_(span))],
                ["doc_id", "score", "offending"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, offending array<struct<start:int,stop:int,score:double>>"
    return tables.texts(docs).mapInArrow(run, schema)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth that is held out."""
    docs = tables.read(spark, base_dir, "documents")
    held_out = samples.held_out(5, 0)
    model = fit(docs, tables.read(spark, base_dir, "labels").filter(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
