"""Text quality by positive-unlabelled learning.

Good texts are known by their labels; what the rest of a crawl is worth isn't. The
classifier sees trusted good texts and unlabelled text alone. It estimates the share of
good text among the latter, the class prior, and minimises the non-negative unbiased
risk: the part of the unlabelled risk that good texts explain is taken off, though never
below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm import samples, tables

#: Trusted and unlabelled documents that a model is fitted on, each.
SAMPLE = 6000
ACCEPTED = 0.7
#: Shares of these classes of bytes in a text.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", b"\n", b" \t\r\v\f")
MASKS = np.array([np.isin(np.arange(256), list(own)) for own in CLASSES], float)
FEATURES = len(CLASSES) + 7
HIDDEN = 12


def features(text: str) -> np.ndarray:
    """How a whole text is written: characters, repetition and lengths, not its topic."""
    data, words, lines = text.encode(), text.split(), text.split("\n")
    n, letters = max(1, len(words)), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = MASKS @ letters / max(1, len(data))
    repeated = sum(map(eq, words, words[1:])) / n
    distinct = len(set(words))
    return np.array([
        *np.sqrt(shares), shares[1] / max(1e-9, shares[0] + shares[1]), np.sqrt(repeated), distinct / n,
        np.log1p(distinct), np.log1p(n), np.log1p(len(data) / n), len(set(lines)) / len(lines),
    ])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(text.as_py()).tolist() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.float64()))], ["label", "features"])


class Model:
    """A network with one hidden layer over standardised features."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, parameters: list[np.ndarray]):
        self.mean, self.spread, self.parameters = mean, spread, parameters

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b, c, d = self.parameters
        x = np.clip((x - self.mean) / self.spread, -6, 6)
        hidden = np.tanh(x @ a + b)
        return x, hidden, 1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30)))

    def score(self, x: np.ndarray) -> np.ndarray:
        return self._layers(x)[2][:, 0]

    @classmethod
    def fit(cls, good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, rate: float = 0.02) -> Model:
        """Minimise ``prior * E_good[loss(1)] + max(0, E_unlabelled[loss(0)] - prior * E_good[loss(0)])``
        with logistic loss and Adam."""
        x = np.concatenate([good, unlabelled])
        random = np.random.default_rng(0)
        parameters = [random.normal(0, 0.3, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.3, (HIDDEN, 1)), np.zeros(1)]
        model = cls(x.mean(axis=0), x.std(axis=0) + 1e-6, parameters)
        is_good = (np.arange(len(x)) < len(good))[:, None]
        m, v = [0.0] * 4, [0.0] * 4
        for step in range(1, steps + 1):
            inputs, hidden, p = model._layers(x)
            loss_0 = -np.log(np.maximum(1 - p, 1e-12))
            rest = loss_0[len(good) :].mean() - prior * loss_0[: len(good)].mean()
            # Slopes of the losses by the network's output: p - 1 for a good text, p for another.
            rest_slope = np.where(is_good, -prior * p / len(good), p / len(unlabelled))
            slope = np.where(is_good, prior * (p - 1) / len(good), 0) + rest_slope if rest >= 0 else -rest_slope
            back = (slope @ parameters[2].T) * (1 - hidden**2)
            slopes = [inputs.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]
            for k, own in enumerate(slopes):
                own = own + 1e-5 * parameters[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * own, 0.99 * v[k] + 0.01 * own**2
                parameters[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
        return model


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones.

    Above any score lie at least as many unlabelled texts as that share of the good ones
    would bring, and hardly more where nothing else scores as high. So the least ratio of
    both parts estimates it. The scores come from a model of one half of the texts and are
    counted on the other; a margin for chance keeps a few high scores from deciding."""
    model = Model.fit(good[::2], unlabelled[::2], prior=0.5, steps=300)
    above, rest = np.sort(model.score(good[1::2])), np.sort(model.score(unlabelled[1::2]))
    if not len(above) or not len(rest):
        return 0.5
    part = 1 - np.arange(len(above)) / len(above)
    other = 1 - np.searchsorted(rest, above) / len(rest)
    margin = 1 / np.sqrt(len(above)) + 1 / np.sqrt(len(rest))
    best = np.argmin((other + margin) / part)
    return float(np.clip(other[best] / part[best], 0.01, 0.99))


def fit(docs: DataFrame, labels: DataFrame, held_out: Column, size: int = SAMPLE) -> Model:
    """A model from about ``size`` documents that ``labels.quality`` marks 1 and as many
    of ``docs`` whatever they are, both outside ``held_out``. Other labels aren't used.
    Raises ``ValueError`` where no text is marked 1."""
    known = labels.filter(~held_out & (F.col("quality") == 1))
    if known.isEmpty():
        raise ValueError("no document is labelled as good")
    good = samples.labelled(docs, known, "quality", size)
    every = max(1, docs.count() // size)
    rest = tables.texts(docs.filter(~held_out & (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))).select(F.lit(-1).alias("label"), "text")
    rows = good.union(rest).mapInArrow(_features, "label int, features array<double>").collect()
    own = [np.array([row.features for row in rows if row.label == label]).reshape(-1, FEATURES) for label in (1, -1)]
    return Model.fit(*own, prior=class_prior(*own))


def _scored(docs: DataFrame, columns: list[str], model: Model) -> DataFrame:
    """``columns`` of ``docs`` as a ``row``, with the ``score`` of its text."""
    shared = docs.sparkSession.sparkContext.broadcast((model.mean, model.spread, model.parameters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            found = np.array([features(value.as_py() or "") for value in batch.column(batch.num_columns - 1)])
            scores = pa.array(own.score(found.reshape(-1, FEATURES)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "score"])

    rows = docs.select(F.struct(*columns).alias("row"), "text")
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a whole text is good, for each row. A null
    text counts as empty, and an empty one is scored by its features like any other."""
    return _scored(docs, ["doc_id"], model).select("row.doc_id", "score")


def accepted(docs: DataFrame, model: Model, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more."""
    return _scored(docs, docs.columns, model).filter(F.col("score") >= least).select("row.*")


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned without the quarter that is held out. Without
    any document labelled as good, this raises ``ValueError``."""
    docs, held_out = tables.read(spark, base_dir, "documents"), samples.held_out(4, 2)
    model = fit(docs, tables.read(spark, base_dir, "labels"), held_out)
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
