"""Encoding, licence notices, classifiers, mixing, neighbours and main texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import licenses, mixing, neighbours, pieces, quality, samples, toxicity

ODD = ["", None, " ", "  two  spaces ", "tab\tnew\n\nline", "a▁b ▁▁", "é　ﬁ�\x00", "<s> </s>", "word " * 20_000, "x" * 30_000]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pieces_equal_the_library(spark, monkeypatch):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(_docs(spark, ODD))).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].text == library.decode(ids)
    monkeypatch.setattr(pieces, "TABLE_WORDS", 3)
    monkeypatch.setattr(pieces, "SLICE_CHARS", 5)
    with open(pieces.default_model(), "rb") as model:
        table = pieces.WordTable(model.read())
    packed = list(table.encode(["one two three four", "one two", ""]))
    assert np.frombuffer(packed[1], "<u4").tolist() == library.encode("one two", add_bos=True, add_eos=True)


def test_licence_notices(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0. All rights reserved.",
        "This work is under CC BY-SA 4.0; cc by cc by",
        "GNU General Public License, version 3",
        "nothing here", None, "", "Äll rights reserved", "rights " * 5000,
    ]
    got = [tuple(r)[1:7] for r in licenses.summary(licenses.detections(_docs(spark, texts))).orderBy("doc_id").collect()]
    assert got[0] == (11, 1, 8, 8, "reserved", "apache-2.0,reserved")
    assert got[1] == (13, 3, 4, 11, "cc-by", "cc-by,cc-by-sa-4.0")
    assert got[2] == (6, 1, 1, 1, "gpl", "gpl,gpl-3.0")
    assert got[3:6] == [(2, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", "")]
    assert got[6][1] == 0 and got[7][:2] == (5000, 0)


def test_licence_names_joined_to_their_version(spark):
    expected = {
        "Licensed under GPLv3": "gpl-3.0",
        "GPL2 or later": "gpl-2.0",
        "under the LGPLv2.1": "lgpl-2.1",
        "LGPL 2.1": "lgpl-2.1",
        "LGPLv3+": "lgpl-3.0",
        "(AGPLv3)": "agpl-3.0",
        "Redistribution in binary form must reproduce the above copyright notice": "bsd-2-clause",
    }
    rows = licenses.summary(licenses.detections(_docs(spark, list(expected)))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(expected.values())
    assert all(r.score >= 0.8 for r in rows)


def _held_out_accuracy(rows) -> float:
    known = [r for r in rows if r.held_out and r.label is not None]
    return sum(r.predicted == r.label for r in known) / len(known)


def test_classifiers_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    for found, column, least in ((quality.text_quality, "quality", 0.98), (toxicity.toxic_documents, "toxic", 0.96)):
        rows = found(spark, base).join(labels.select("doc_id", F.col(column).alias("label")), "doc_id", "left").collect()
        assert all(0 <= r.score <= 1 for r in rows)
        assert _held_out_accuracy(rows) >= least


def test_toxic_sentences_are_located(spark):
    # Made up for the test: "zorg" is the insult.
    dice = random.Random(2)
    sentence = lambda: " ".join(dice.choice("aba ceci dodo efi guna hilo".split()) for _ in range(6)) + ". "
    texts = ["".join(sentence() for _ in range(5)) + ("You zorg. " if i % 3 == 0 else "") for i in range(300)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, None)], "doc_id long, toxic int")
    rows = toxicity.score(_docs(spark, [*texts[200:], None, ""]), toxicity.fit(docs, labels)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts[200:]):
        assert (row.score >= 0.5) == ("zorg" in text)
        assert ["zorg" in text[o.start : o.stop] for o in row.offending] == ["zorg" in text] * ("zorg" in text)
    assert [r.score for r in rows[-2:]] == [0, 0]


def test_quality_keeps_all_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("score", F.lit("own"))
    model = quality.fit(docs, spark.read.parquet(f"{base}/labels.parquet"), samples.held_out(4, 2))
    kept = quality.accepted(docs, model)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()
    with pytest.raises(ValueError, match="no document"):
        quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"), samples.held_out(4, 2))


def test_mixture_meets_its_targets(spark):
    rows = [(i, "one two three", s) for i, s in enumerate(["big"] * 900 + ["small"] * 90 + [None] * 10)] + [(1000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit(0))
    drawn = {r.source: r for r in mixing.counted(docs, repetition=3.0).groupBy("source").agg(F.first("epochs").alias("epochs"), F.min("copies").alias("least"), F.sum("copies").alias("n")).collect()}
    assert drawn["big"].epochs == 1 and drawn["big"].n == 900
    assert drawn[None].epochs == pytest.approx(3, abs=1e-3) and all(r.least >= 1 for r in drawn.values())
    # Each epoch of a source places its blocks anew and without a gap.
    orders = {}
    for row in mixing.draws(docs, repetition=3.0).collect():
        for read in row.reads:
            orders.setdefault((row.source, read.epoch), {})[read.place] = row.block
    assert all(sorted(order) == list(range(len(order))) for order in orders.values())
    first, second = [[order[place] for place in sorted(order)] for order in (orders["small", 0], orders["small", 1])]
    assert first != second and set(second) <= set(first)
    mixed = mixing.mixture(docs, repetition=3.0)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.n for r in drawn.values())
    shares = spark.createDataFrame([(0.9,), (0.09,), (0.01,)], "share double")
    power = np.array([0.9, 0.09, 0.01]) ** mixing.exponent(shares, entropy=0.8)
    weights = power / power.sum()
    assert -(weights * np.log(weights)).sum() / np.log(3) == pytest.approx(0.8, abs=1e-4)
    assert mixing.counted(docs.filter("false"), repetition=2.0).count() == 0


def test_neighbours_equal_brute_force_when_all_cells_are_visited(spark):
    random_ = np.random.default_rng(1)
    points = random_.normal(size=(700, 6)).astype("f4")
    points[50:80] = points[0]
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    rows += [(1000, None), (1100, [0.0] * 6), (1200, [None] + [1.0] * 5), (1300, [float("nan")] * 6), (1400, [1.0])]
    got = neighbours.search(spark.createDataFrame(rows, "id long, vector array<float>"), F.col("id") % 100 == 0).collect()
    x = points.astype(float)
    for query in range(0, 700, 100):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        expected = np.lexsort((np.arange(700), distance))[:10].tolist()
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == expected
    assert {r.query_id for r in got} == set(range(0, 700, 100))
    assert neighbours.search(spark.createDataFrame([], "id long, vector array<float>"), F.lit(True)).count() == 0


def test_neighbours_of_most_queries_are_found(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{base}/embeddings.parquet").filter(neighbours.valid("embedding")).collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(spark, base).collect()}
    hits = []
    for at in np.flatnonzero(ids % 100 == 0):
        distance = ((x - x[at]) ** 2).sum(axis=1)
        distance[at] = np.inf
        hits += [(ids[at], other) in found for other in ids[np.lexsort((ids, distance))[:10]]]
    assert np.mean(hits) >= 0.9


def test_the_sample_for_toxicity_is_bounded_in_bytes(spark):
    rows = [(i % 2, bytes([i]) * (1000 if i % 5 else 90_000), b"1234") for i in range(200)]
    bags = spark.createDataFrame(rows, "label int, slots binary, sizes binary")
    kept = toxicity.bounded(bags, 40_000).collect()
    assert {row.label for row in kept} == {0, 1}
    for label in (0, 1):
        sizes = [len(row.slots) + 4 for row in kept if row.label == label]
        assert 38_000 < sum(sizes) <= 40_000 and max(sizes) < 2000
    assert toxicity.bounded(bags.filter("length(slots) = 1000"), 10**9).count() == 160


def test_the_share_of_good_texts_is_estimated_without_bad_labels():
    dice = np.random.default_rng(3)
    draw = lambda n, middle: dice.normal(middle, 1, (n, quality.FEATURES))
    for share in (0.2, 0.5, 0.8):
        mixed = dice.permutation(np.concatenate([draw(int(4000 * share), 0), draw(int(4000 * (1 - share)), 1.5)]))
        assert quality.class_prior(draw(2000, 0), mixed) == pytest.approx(share, abs=0.06)


def test_clustered_vectors_need_few_visits():
    dice = np.random.default_rng(4)

    def share(points: np.ndarray) -> float:
        half = points.shape[1] // 2
        index = neighbours.Index(2 * half, (neighbours._centroids(points[:, :half], 64), neighbours._centroids(points[:, half:], 64)))
        index.counts = np.zeros((64, 64), np.int64)
        np.add.at(index.counts, tuple(x.argmin(axis=1) for x in index.distances(points)), 1)
        return neighbours.share_to_visit(index, points, 10)

    centres = dice.normal(size=(60, 32)) * 20
    assert share(centres[dice.integers(60, size=4000)] + dice.normal(size=(4000, 32))) < 0.1
    assert share(dice.normal(size=(4000, 32))) > 0.3
