"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in two halves and each half is quantised by a codebook of its own, so
two books of K centroids divide the vectors into K x K cells. A query visits cells in
the order of its summed distances to their two centroids, which a heap yields one by
one, until they hold enough vectors; these are reranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from tallyframe.llm import tables

#: Least and most centroids of each half, vectors of a cell that their number aims at, and
#: vectors that they are fitted on.
CENTROIDS, CELL, SAMPLE = (64, 1024), 12, 20_000
#: Part of the nearest vectors that a query's cells must hold, queries that it is measured
#: on, and the least number of vectors that the cells must hold.
RECALL, MEASURED, LEAST = 0.95, 300, 2000
#: Vectors of a block, which a task holds while queries pass by.
BLOCK = 32_768


def valid(column: str, size: int | None = None) -> Column:
    """Whether a vector has finite components that aren't all zero, and ``size`` of them."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    right = F.size(column) == size if size else F.size(column) > 0
    return F.coalesce(right & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    random = np.random.default_rng(0)
    own = points[random.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = ((own**2).sum(axis=1) - 2 * points @ own.T).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(own))
        sums = np.stack([np.bincount(nearest, dimension, len(own)) for dimension in points.T], axis=1)
        own = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], own)
    return own


def _vectors(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


class Index:
    """Codebooks of both halves and the number of vectors in each cell."""

    def __init__(self, size: int, books: tuple[np.ndarray, np.ndarray]):
        self.size, self.books, self.counts = size, books, None

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each half to each of its centroids."""
        halves = vectors[:, : self.size // 2], vectors[:, self.size // 2 :]
        return [((x[:, None] - book) ** 2).sum(axis=2) for x, book in zip(halves, self.books)]

    def visited(self, first: np.ndarray, second: np.ndarray, enough: int) -> np.ndarray:
        """Which cells a query visits, given its distances to the centroids of each half."""
        rows, columns = np.argsort(first), np.argsort(second)
        seen, held = np.zeros(self.counts.shape, bool), 0
        heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = rows[i], columns[j]
            seen[cell] = True
            held += self.counts[cell]
            if j + 1 < len(columns):
                heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
        return seen


def share_to_visit(index: Index, points: np.ndarray, k: int, recall: float = RECALL) -> float:
    """The part of all vectors that the cells of a query must hold to have ``recall`` of its
    ``k`` nearest, measured on some of the sampled ``points`` among all of them. In a
    sample neighbours are further away than in the table, so this is rather too much."""
    cells = np.stack([x.argmin(axis=1) for x in index.distances(points)], axis=1)
    held = index.counts.ravel()
    needed = []
    for at in range(min(MEASURED, len(points))):
        distances = ((points - points[at]) ** 2).sum(axis=1)
        distances[at] = np.inf
        nearest = np.argsort(distances)[: min(k, len(points) - 1)]
        first, second = (x[0] for x in index.distances(points[at : at + 1]))
        order = np.argsort((first[:, None] + second).ravel())
        sums = np.empty(len(held))
        sums[order] = held[order].cumsum()
        needed += sums[cells[nearest, 0] * len(second) + cells[nearest, 1]].tolist()
    return float(np.quantile(needed, recall) / max(1, held.sum())) if needed else 1.0


def _cells(vectors: DataFrame, index: Index) -> DataFrame:
    """``vectors`` with the centroid of each half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [pa.array(x.argmin(axis=1).astype(np.int32)) for x in index.distances(_vectors(batch["vector"], index.size))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *near], ["id", "vector", "i", "j"])

    return vectors.mapInArrow(run, "id long, vector array<float>, i int, j int")


def _visits(queries: DataFrame, index: Index, enough: int) -> DataFrame:
    """A row for each query and centroid of the first half, with the centroids of the
    second half that make a visited cell with it, as packed bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, masks = [], [], []
            for at, halves in enumerate(zip(*index.distances(_vectors(batch["vector"], index.size)))):
                seen = index.visited(*halves, enough)
                own = np.flatnonzero((seen & (index.counts > 0)).any(axis=1))
                ids += [at] * len(own)
                rows += own.tolist()
                masks += [np.packbits(seen[i]).tobytes() for i in own]
            yield pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(ids, pa.int64())) for column in batch.columns), pa.array(rows, pa.int32()), pa.array(masks, pa.binary())],
                ["id", "vector", "i", "visited"],
            )

    return queries.mapInArrow(run, "id long, vector array<float>, i int, visited binary")


def _nearest(index: Index, k: int):
    """Ranks blocks of vectors for the queries that follow each block in a task's rows."""
    def best(ids: np.ndarray, vectors: np.ndarray, j: np.ndarray, query: int, at: np.ndarray, visited: bytes) -> list[tuple]:
        here = np.unpackbits(np.frombuffer(visited, np.uint8))[j].astype(bool) & (ids != query)
        if not here.any():
            return []
        ids, vectors = ids[here], vectors[here]
        rough = (vectors**2).sum(axis=1) - 2 * vectors @ at
        if len(ids) > k:  # a margin keeps ties that rounding parts
            near = rough <= np.partition(rough, k - 1)[k - 1] + 1e-9 * (1 + at @ at + np.abs(rough).max())
            ids, vectors = ids[near], vectors[near]
        exact = np.sqrt(((vectors - at) ** 2).sum(axis=1))
        order = np.lexsort((ids, exact))[:k]
        return [(query, int(ids[x]), float(exact[x])) for x in order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, ready = None, [], None
        for batch in batches:
            found = []
            keys = np.stack([batch["i"].to_numpy(), batch["block"].to_numpy(), batch["visited"].is_valid().to_numpy(zero_copy_only=False)], axis=1)
            vectors, ids, j = _vectors(batch["vector"], index.size), batch["id"].to_numpy(), batch["j"].to_numpy()
            for start, stop in _runs(keys):
                own = tuple(keys[start, :2])
                if own != block:
                    block, parts, ready = own, [], None
                if not keys[start, 2]:
                    parts.append((ids[start:stop], vectors[start:stop], j[start:stop]))
                    continue
                if parts and ready is None:
                    ready = [np.concatenate(x) for x in zip(*parts)]
                for at in range(start, stop) if ready else ():
                    found += best(*ready, int(ids[at]), vectors[at], batch["visited"][at].as_py())
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and stop of each run of equal rows."""
    if len(keys):
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        yield from zip([0, *cuts], [*cuts, len(keys)])


def fit(vectors: DataFrame, size: int, k: int) -> tuple[Index, float]:
    """Codebooks from at most ``SAMPLE`` vectors with the size of every cell, and the part of
    all vectors that a search for the ``k`` nearest has to visit."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    points = _vectors(sample, size)
    centroids = int(np.clip((vectors.count() / CELL) ** 0.5, *CENTROIDS))
    index = Index(size, (_centroids(points[:, : size // 2], centroids), _centroids(points[:, size // 2 :], centroids)))
    counts = np.zeros([len(book) for book in index.books], np.int64)
    for row in _cells(vectors, index).groupBy("i", "j").count().collect():
        counts[row.i, row.j] = row["count"]
    index.counts = counts
    return index, share_to_visit(index, points, k)


def search(vectors: DataFrame, is_query: Column, k: int = 10, visited: float | None = None) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` (``id``, ``vector``) that
    ``is_query`` chooses: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance; ties go to the smaller id.

    A query's own id is no candidate. Vectors that are null or zero, hold null or
    non-finite components, or differ in size from most take no part. Cells with many
    vectors are dealt to blocks, and all vectors of a visited cell are compared. ``visited``
    is the part of all vectors that a query's cells must hold; by default it is measured.
    """
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("query_id", "vec_id")] + [T.StructField("score", T.DoubleType())])
    sizes = vectors.filter(valid("vector")).groupBy(F.size("vector").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    if most is None or most.size < 2:
        return vectors.sparkSession.createDataFrame([], schema).select("query_id", F.lit(0).alias("rank"), "vec_id", "score")
    vectors = vectors.filter(valid("vector", most.size)).select(F.col("id").cast("long"), F.col("vector").cast("array<float>"))
    index, measured = fit(vectors, most.size, k)
    blocks = F.lit([int(-(-n // BLOCK)) or 1 for n in index.counts.sum(axis=1)])[F.col("i")]
    rows = _cells(vectors, index).select(
        "i", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), "id", "vector", "j", F.lit(None).cast("binary").alias("visited")
    )
    enough = max(LEAST, int((measured if visited is None else visited) * index.counts.sum()))
    queries = _visits(vectors.filter(is_query), index, enough).select(
        "i", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "id", "vector", F.lit(0).alias("j"), "visited"
    )
    dealt = rows.union(queries).repartition("i", "block").sortWithinPartitions("i", "block", F.col("visited").isNotNull())
    ranked = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        dealt.mapInArrow(_nearest(index, k), schema)
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = tables.read(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(vectors, F.col("id") % 100 == 0)
