"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import negatives

SCHEMA = "id long, label int, vector array<float>, rank string"


def plain(rows: dict, anchors: list[int], k: int = 5) -> set[tuple]:
    found = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, (own, other) in rows.items() if i != anchor)
        for score, positive, _ in [row for row in scores if row[2] == label][:k]:
            own = [row for row in scores if row[2] != label and -80 * score <= -100 * row[0] <= -100 * score][:k]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(own, 1)}
    return found


@pytest.mark.parametrize("size", [1, 13, 64])
def test_negatives_equal_scoring_every_pair(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "SMALL_BLOCK", 100)
    dice = np.random.default_rng(size)
    centres = dice.normal(size=(4, size))
    rows = []
    for i in range(400):
        label = int(dice.integers(4))
        vector = (centres[label] + dice.normal(size=size) * (0.3 + label)).astype(np.float32).tolist()
        rows.append((i, label, rows[0][2] if i % 9 == 4 else vector, "x"))
    odd = [(1000, 1, None, "x"), (1010, None, [1.0] * size, "x"), (1020, 1, [float("nan")] * size, "x"), (1030, 2, [], "x")]
    table = spark.createDataFrame(rows + odd + rows[:60], SCHEMA).repartition(4)
    got = negatives.hard_negatives(table, F.col("id") % 10 == 0)
    whole = {i: (label, [int(np.floor(np.float64(x) * 256)) for x in vector]) for i, label, vector, _ in rows}
    found = [tuple(row) for row in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(whole, range(0, 400, 10))
    assert found


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_bounds_hold_every_score():
    dice = np.random.default_rng(1)
    vectors = dice.integers(-1000, 1000, (200, 30))
    summaries = negatives.Summaries(vectors)
    scores = vectors @ vectors.T
    widths = []
    for means, deviations in summaries.levels:
        spread = deviations @ deviations.T + 1e-3
        assert (np.abs(scores - means @ means.T) <= spread).all()
        widths.append(spread.mean())
    assert widths == sorted(widths, reverse=True)
