"""Compression of vectors to short codes by integer product quantisation.

Vectors are cut into equal parts, and each part position has a codebook whose entries
are means of the parts nearest to them. The vectors of a batch are kept as one row: for
each part position its parts in the order of a Hilbert curve, in flat blocks of
neighbours with the box that holds them and their sum. An entry that is further from
all of a box than another can be is left out for the whole block. Mostly a few entries
remain, whose distances are exact integers; where a single one does, the block's sum is
all that its next mean needs. So every count, mean and error is exact, and repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm import tables

#: Parts in a block.
BLOCK = 64
#: A component is this often its value, rounded down.
STEPS = 256
#: Greatest component whose distances fit 64 bits, whatever the part's size up to 64.
LIMIT = 1 << 27


def finite(column: str) -> Column:
    """Whether a vector has components, all of them finite."""
    every = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(column) > 0) & every, F.lit(False))


def whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal size with each component as a whole number of steps."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * STEPS)
    if len(flat) and np.abs(flat).max() > LIMIT:
        raise ValueError(f"components beyond {LIMIT // STEPS} can't be compared exactly")
    return flat.astype(np.int64).reshape(len(vectors), -1)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of ``cells``, rows of whole numbers below 2**bits.

    From the highest bit down, a cell's corner decides how the curve turns within it."""
    cells = cells.copy()
    for at in range(bits - 1, 0, -1):
        lower = (1 << at) - 1
        for i in range(cells.shape[1]):
            upper = (cells[:, i] >> at & 1) > 0
            swap = np.where(upper, 0, (cells[:, 0] ^ cells[:, i]) & lower)
            cells[:, 0] ^= np.where(upper, lower, swap)
            cells[:, i] ^= swap
    cells = np.bitwise_xor.accumulate(cells, axis=1)
    turn = np.zeros(len(cells), np.int64)
    for at in range(bits - 1, 0, -1):
        turn ^= np.where(cells[:, -1] >> at & 1, (1 << at) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for at in range(bits - 1, -1, -1):
        for column in cells.T:
            keys = keys << 1 | (column ^ turn) >> at & 1
    return keys


def curve_order(points: np.ndarray) -> np.ndarray:
    """The order of ``points`` along a curve through the box around them. Where they have
    more than 62 dimensions, the first 62 decide."""
    points = points[:, :62]
    bits = min(10, 62 // points.shape[1])
    low = points.min(axis=0)
    width = max(1, int((points.max(axis=0) - low).max()))
    return np.argsort(hilbert_keys((points - low) * ((1 << bits) - 1) // width, bits), kind="stable")


class Blocks:
    """The parts of one position of some vectors: ``points`` in curve order, padded to
    whole blocks by the last one, with ``low``, ``high`` and ``sums`` of each block."""

    def __init__(self, points: np.ndarray, order: np.ndarray):
        self.order, self.n = order, len(order)
        self.sizes = np.full(-(-self.n // BLOCK), BLOCK)
        self.sizes[-1] -= -self.n % BLOCK
        self.points = np.pad(points, ((0, -self.n % BLOCK), (0, 0)), "edge").reshape(len(self.sizes), BLOCK, -1)
        self.low, self.high = self.points.min(axis=1), self.points.max(axis=1)
        self.sums = np.add.reduceat(points, np.arange(0, self.n, BLOCK), axis=0)

    @classmethod
    def sorted(cls, points: np.ndarray) -> Blocks:
        order = curve_order(points)
        return cls(points[order], order)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be the nearest of a block's parts: those no further from its
        box than the box's furthest corner is from any one entry."""
        low, high = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(low, high), 0) ** 2).sum(axis=2)
        furthest = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=2)
        return nearest <= furthest.min(axis=1, keepdims=True)

    def _measured(self, entries: np.ndarray, listed: np.ndarray) -> Iterator[tuple]:
        """Blocks with as many entries in their shortlists, the nearest entry of each of
        their parts (ties: the lower index) and the squared distance to it."""
        lengths = listed.sum(axis=1)
        for length in np.unique(lengths[lengths > 0]):
            blocks = np.flatnonzero(lengths == length)
            choice = np.nonzero(listed[blocks])[1].reshape(-1, length)
            distances = np.stack([((self.points[blocks] - entries[own][:, None]) ** 2).sum(axis=2) for own in choice.T])
            best = distances.argmin(axis=0)
            yield blocks, np.take_along_axis(choice, best, axis=1), distances.min(axis=0)

    def means(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the parts nearest to each entry."""
        listed = self.shortlists(entries)
        alone = listed.sum(axis=1) == 1
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        only = listed[alone].argmax(axis=1)
        np.add.at(sums, only, self.sums[alone])
        np.add.at(counts, only, self.sizes[alone])
        listed[alone] = False
        for blocks, nearest, _ in self._measured(entries, listed):
            real = np.arange(BLOCK) < self.sizes[blocks][:, None]
            np.add.at(sums, nearest[real], self.points[blocks][real])
            counts += np.bincount(nearest[real], minlength=len(entries))
        return sums, counts

    def assigned(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part and the squared distance, in the vectors' order."""
        found = np.zeros((2, len(self.sizes), BLOCK), np.int64)
        for blocks, nearest, distances in self._measured(entries, self.shortlists(entries)):
            found[:, blocks] = nearest, distances
        placed = np.empty((2, self.n), np.int64)
        placed[:, self.order] = found.reshape(2, -1)[:, : self.n]
        return placed[0], placed[1]


def flat_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """One row for each batch of ``vectors`` (``id``, ``vector``, ...): ``rows``, all other
    columns of its vectors, and ``points`` and ``places``, the parts of every position in
    the order of its curve and the vectors they come from."""
    others = [field for field in vectors.schema if field.name != "vector"]
    row = T.ArrayType(T.StructType(others))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = whole_numbers(batch["vector"])
            own = [Blocks.sorted(points) for points in np.split(whole, parts, axis=1)]
            rows = pa.StructArray.from_arrays([batch[field.name] for field in others], [field.name for field in others])
            points = b"".join(x.points.reshape(-1, x.points.shape[2])[: x.n].astype("<i4").tobytes() for x in own)
            places = b"".join(x.order.astype("<i4").tobytes() for x in own)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([points], pa.binary()), pa.array([places], pa.binary())],
                ["rows", "points", "places"],
            )

    return vectors.mapInArrow(run, T.StructType([T.StructField("rows", row), T.StructField("points", T.BinaryType()), T.StructField("places", T.BinaryType())]))


def _opened(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, list[Blocks]]]:
    for at in range(len(batch)):
        places = np.frombuffer(batch["places"][at].as_buffer(), "<i4").reshape(parts, -1)
        points = np.frombuffer(batch["points"][at].as_buffer(), "<i4").astype(np.int64).reshape(*places.shape, -1)
        yield at, [Blocks(own, order) for own, order in zip(points, places)]


def _refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to those
    of ``books``. Entries that no part is nearest to stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for _, parts in _opened(batch, len(books)):
                for part, own in enumerate(parts):
                    more = own.means(books[part])
                    sums[part] += more[0]
                    counts[part] += more[1]
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"],
        )

    partial = blocks.select("points", "places").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    added = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2])]
    books = books.copy()
    for part, entry, n, *sums in partial.groupBy("part", "entry").agg(F.sum("n"), *added).collect():
        books[part, entry] = [total // n for total in sums]
    return books


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``id``, ``vector`` and any other columns but ``code`` and
    ``error``), and the codebooks, by part, entry and component.

    The codebooks start from the ``entries`` vectors of smallest id, or all if there are
    fewer. Each row comes back with ``code``, one byte for each part, and ``error``, its
    squared distance from what the code stands for, in whole steps; without ``vector``.
    Vectors that are null or empty or hold null or non-finite components take no part;
    others must agree in size, a multiple of ``parts``. Repeated rows each count.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code has one byte for each part; {entries} entries don't fit")
    usable = vectors.filter(finite("vector"))
    first = usable.select("id", "vector").orderBy("id", "vector").limit(entries).toArrow()["vector"].combine_chunks()
    if len(first) and (len(first[0]) % parts or len(set(map(len, first))) > 1):
        raise ValueError(f"vectors must have one size, a multiple of {parts}")
    size = len(first[0]) // parts if len(first) else 1
    books = whole_numbers(first).reshape(-1, parts, size).swapaxes(0, 1) if len(first) else np.zeros((parts, 0, size), np.int64)
    blocks = tables.staged(flat_blocks(usable, parts), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        books = _refined(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, own in _opened(batch, parts):
                codes, errors = zip(*(part.assigned(book) for part, book in zip(own, books)))
                packed = np.stack(codes, axis=1).astype(np.uint8)
                rows = batch["rows"].slice(at, 1).flatten()
                columns = [*rows.flatten(), pa.array([code.tobytes() for code in packed], pa.binary()), pa.array(np.sum(errors, axis=0))]
                yield pa.RecordBatch.from_arrays(columns, [*(field.name for field in rows.type), "code", "error"])

    kept = [field for field in vectors.schema if field.name != "vector"]
    schema = T.StructType([*kept, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(run, schema), books


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of its label and a digest
    of the codebooks, by which runs can be compared."""
    vectors = tables.read(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    codes, books = compress(vectors)
    # Written first, so that a label with very many vectors can be split in the join.
    codes = tables.staged(codes, "vector-codes")
    errors = tables.staged(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
