"""Vector codes against plain k-means over whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from tallyframe.llm import compression

SCHEMA = "id long, vector array<float>, label int, points string"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Every part against every entry, with Python's own integers for the means."""
    cut = np.floor(vectors.astype(float) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    nearest = lambda p: ((cut[:, p, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(parts):
            own = nearest(p).argmin(axis=1)
            for entry in set(own.tolist()):
                members = cut[own == entry, p]
                books[p, entry] = [sum(column) // len(members) for column in members.T.tolist()]
    found = [nearest(p) for p in range(parts)]
    return np.stack([x.argmin(axis=1) for x in found], axis=1), sum(x.min(axis=1) for x in found), books


@pytest.mark.parametrize("n, entries", [(700, 32), (5, 32), (1, 4)])
def test_codes_equal_plain_k_means(spark, n, entries):
    dice = np.random.default_rng(n)
    vectors = dice.normal(size=(n, 12)).astype(np.float32)
    vectors[n // 2 :: 7] = vectors[0]
    vectors[1::5] = np.round(vectors[1::5])
    rows = [(i, vector.tolist(), i % 3 or None, "x") for i, vector in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [1.0, None] * 6, 1, "x"), (-3, [float("nan")] * 12, 1, "x"), (-4, [float("inf")] * 12, 1, "x"), (-5, [], 1, "x")]
    found, books = compression.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), 3, entries, 2)
    assert found.columns == ["id", "label", "points", "code", "error"]
    codes, errors, expected = plain_codes(vectors, 3, entries, 2)
    assert books.tolist() == expected.tolist()
    got = {row.id: (list(row.code), row.error, row.label) for row in found.collect()}
    assert got == {i: (codes[i].tolist(), int(errors[i]), i % 3 or None) for i in range(n)}


def test_no_vectors_and_unequal_sizes(spark):
    found, _ = compression.compress(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert found.count() == 0
    with pytest.raises(ValueError, match="one size"):
        compression.compress(spark.createDataFrame([(1, [1.0] * 16, 1, "x"), (2, [1.0] * 32, 1, "x")], SCHEMA))


def test_the_curve_takes_single_steps():
    for size, bits in ((1, 3), (2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size, indexing="ij"), axis=-1).reshape(-1, size)
        path = cells[np.argsort(compression.hilbert_keys(cells, bits))]
        assert np.abs(np.diff(path, axis=0)).sum(axis=1).tolist() == [1] * (len(cells) - 1)


def test_repeated_rows_and_blocks_of_one_entry():
    points = np.repeat([[0, 0], [1000, 1000]], compression.BLOCK * 2, axis=0)
    blocks = compression.Blocks.sorted(points)
    entries = np.array([[1, 1], [999, 999], [1, 1]])
    assert blocks.shortlists(entries).sum(axis=1).tolist() == [2, 2, 1, 1]
    sums, counts = blocks.means(entries)
    assert counts.tolist() == [128, 128, 0] and sums.tolist() == [[0, 0], [128_000, 128_000], [0, 0]]
