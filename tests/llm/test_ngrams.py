"""The n-gram model against a plain version, and the odd rows it has to bear."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import ngrams

TRAINING = [
    "The cat sat on the mat", "the cat ate  the rat", "A rat sat\ton the cat", "the dog sat on the dog", "",
    None, "the cat sat on the mat", "é É à la carte", "the mat sat on a mat and the cat ran on and on",
]
OTHERS = ["the cat sat on a dog", "unseen words only", " the the \n", ""]


def plain_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + ["</s>"]


def plain_model(texts: list, order: int):
    """Probability of a token after a context, straight from the definition."""
    grams = Counter()
    for text in texts:
        padded = ["<s>"] * (order - 1) + plain_words(text)
        grams.update(tuple(padded[i - order + 1 : i + 1]) for i in range(order - 1, len(padded)))
    vocabulary = {gram[-1] for gram in grams}
    levels = []
    for _ in range(order):
        rare = Counter(grams.values())
        off = [0.0]
        for n in (1, 2, 3):
            share = rare[1] / (rare[1] + 2 * rare[2]) if rare[1] else 0
            value = n - (n + 1) * share * rare[n + 1] / rare[n] if rare[n] and rare[n + 1] else 0
            off.append(value if 0 < value < n else n / 2)
        contexts = defaultdict(list)
        for gram, n in grams.items():
            contexts[gram[:-1]].append(n)
        levels.insert(0, (grams, contexts, off))
        grams = Counter(gram[1:] for gram in grams)

    def probability(context: tuple, token: str) -> float:
        p = 1 / (len(vocabulary) + 1)
        for size, (counts, contexts, off) in enumerate(levels):
            own = context[len(context) - size :]
            if own in contexts:
                n, seen = counts.get((*own, token), 0), contexts[own]
                p = (n - off[min(n, 3)] + sum(off[min(x, 3)] for x in seen) * p) / sum(seen)
        return p

    return probability, vocabulary


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_version(spark, order):
    rows = [(i, text, "x") for i, text in enumerate(TRAINING + OTHERS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    model = ngrams.fit(docs.filter(F.col("doc_id") < len(TRAINING)), order)
    found = {row.doc_id: row for row in ngrams.score(docs, model).collect()}
    probability, vocabulary = plain_model(TRAINING, order)
    counts = Counter(word for text in TRAINING for word in plain_words(text))
    total = sum(counts.values())
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words = plain_words(text)
        padded = ["<s>"] * (order - 1) + words
        expected = sum(math.log10(probability(tuple(padded[i : i + order - 1]), word)) for i, word in enumerate(words))
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))) for word in words)
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in counts for word in words), total)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(expected, rel=1e-5)
    for context in (("the",), ("<s>",), ("never",)):
        context = ("on",) * (order - 2) + context
        assert sum(probability(context, word) for word in [*vocabulary, "never"]) == pytest.approx(1)


def test_empty_tables_and_unseen_texts(spark):
    schema = "doc_id long, text string"
    model = ngrams.fit(spark.createDataFrame([], schema))
    assert ngrams.score(spark.createDataFrame([], schema), model).count() == 0
    row = ngrams.score(spark.createDataFrame([(None, "some text")], schema), model).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (None, 3, 0, 0, 0)


def test_long_texts_are_cut_only_between_texts(monkeypatch):
    monkeypatch.setattr(ngrams, "SLICE_BYTES", 10)
    texts = pa.array(["word " * 50, "", "a", "b", "c " * 4, "d" * 40])
    slices = list(ngrams._slices(texts))
    assert [text for _, part in slices for text in part.to_pylist()] == texts.to_pylist()
    assert [start for start, _ in slices] == np.cumsum([0] + [len(part) for _, part in slices[:-1]]).tolist()


def test_row_hash_equals_that_of_spark(spark):
    values = [(0, 1), (-1, 2**62), (123456789, -(2**63)), (-2, -1)]
    expected = [row[0] for row in spark.createDataFrame(values, "a long, b long").select(F.xxhash64("a", "b")).collect()]
    assert ngrams.row_hash([np.array(column) for column in zip(*values)]).tolist() == expected
