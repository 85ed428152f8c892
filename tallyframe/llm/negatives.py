"""Hard negatives: vectors of another label that score nearly as high as a positive.

A score is an inner product of whole numbers. Vectors are cut into segments and each
segment's mean and deviation (the length of what the mean leaves) are stored. The product
of two means, times the segment's size, misses the segment's share of a score by the
product of the deviations at most. Such bounds are taken from a few long segments first,
then from shorter ones, and only vectors that can still be among the best, or within the
wanted range, are scored exactly. The bounds lose none of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import tables

#: A component is this often its value, rounded down.
STEPS = 256
#: Segments of a vector at each level.
SEGMENTS = (2, 8)
#: Vectors that a task holds while anchors pass by, and the fewest that get a block.
BLOCK, SMALL_BLOCK = 65_536, 4096
#: Bounds of scores that keep every vector.
ALL = [(-(1 << 62), 1 << 62)]

ROW = "id long, label string, vector array<long>"


def prepared(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` (as text) and ``vector`` in whole steps, of rows whose label isn't
    null and whose vector has components, all finite. Rows of one id count as one, with
    the smallest label and vector."""
    real = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(F.col("label").isNotNull() & (F.size("vector") > 0) & real)
    steps = F.transform("vector", lambda x: F.floor(x.cast("double") * STEPS).cast("long"))
    rows = usable.select(F.col("id").cast("long"), F.struct(F.col("label").cast("string").alias("label"), steps.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


class Summaries:
    """Vectors (rows) with the means and deviations of their segments at each level."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        if len(vectors) and float(np.abs(vectors).max()) ** 2 * size >= 2**62:
            raise ValueError("components are too large for exact scores")
        self.vectors, self.levels = vectors, []
        for n in SEGMENTS:
            cuts = np.unique(np.arange(n) * size // n)
            sizes = np.diff([*cuts, size])
            means = np.add.reduceat(vectors, cuts, axis=1) / sizes
            rest = (vectors - np.repeat(means, sizes, axis=1)) ** 2
            # Means carry the root of the size, so that their product is the segment's share.
            self.levels.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest, cuts, axis=1))))

    def best(self, ids: np.ndarray, rows: np.ndarray, anchor: Summaries, at: int, ranges: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """Of ``rows``, the ``k`` with the highest scores within each range, as pairs of row
        and score; ties go to the smaller id."""
        for own, other in zip(self.levels, anchor.levels):
            middle, spread = own[0][rows] @ other[0][at], own[1][rows] @ other[1][at]
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-3  # what rounding may add
            low, high = middle - spread, middle + spread
            wanted = np.zeros(len(rows), bool)
            for least, most in ranges:
                sure = low[(low >= least) & (high <= most)]
                enough = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else least
                wanted |= (high >= max(least, enough)) & (low <= most)
            rows = rows[wanted]
        scores = self.vectors[rows] @ anchor.vectors[at]
        found = []
        for least, most in ranges:
            own = np.flatnonzero((scores >= least) & (scores <= most))
            if len(own) > k:
                own = own[scores[own] >= np.partition(scores[own], len(own) - k)[len(own) - k]]
            own = own[np.lexsort((ids[rows[own]], -scores[own]))[:k]]
            found.append(np.stack([rows[own], scores[own]], axis=1))
        return found


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
    return batch["id"].to_numpy(), batch["label"].to_numpy(zero_copy_only=False), vectors


def _search(k: int, same_label: bool):
    """Scores the anchors that follow each block of vectors in a task's rows."""
    names = ["anchor_id", "place", "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, ready = None, [], None
        for batch in batches:
            found = []
            keys = np.stack([batch["block"].to_numpy(), batch["ranges"].is_valid().to_numpy(zero_copy_only=False)], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1 if len(keys) else []
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]) if len(keys) else ():
                run_of, is_anchor = keys[start]
                if run_of != block:
                    block, parts, ready = run_of, [], None
                some = batch.slice(start, stop - start)
                if not is_anchor:
                    parts.append(_arrays(some))
                    continue
                if not parts:
                    continue
                if ready is None:
                    ids, labels, vectors = (np.concatenate(x) for x in zip(*parts))
                    ready = ids, labels, Summaries(vectors)
                ids, labels, summaries = ready
                own_ids, own_labels, own_vectors = _arrays(some)
                anchors = Summaries(own_vectors)
                for at, ranges in enumerate(some["ranges"].to_pylist()):
                    rows = np.flatnonzero(((labels == own_labels[at]) == same_label) & (ids != own_ids[at]))
                    bounds = [(one["least"], one["most"]) for one in ranges]
                    for place, best in enumerate(summaries.best(ids, rows, anchors, at, bounds, k)):
                        found += [(int(own_ids[at]), place, int(ids[row]), int(score)) for row, score in best]
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    return run


def best_scores(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, count: int) -> DataFrame:
    """``anchor_id``, ``place``, ``rank`` from 1, ``id`` and ``score``: the ``k`` vectors of
    ``rows`` (as :func:`prepared`) that score highest for each of ``anchors``, which also
    have ``ranges`` of scores, numbered by ``place`` from 0. Only vectors of the anchor's
    own label, or only of others, are taken. ``count`` is the number of ``rows``.

    Vectors are dealt to blocks by id, so a label of any size is spread over them, and
    every anchor passes every block."""
    blocks = max(-(-count // BLOCK), min(rows.sparkSession.sparkContext.defaultParallelism, -(-count // SMALL_BLOCK)), 1)
    kind = dict(anchors.dtypes)["ranges"]
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("long").alias("block"), "id", "label", "vector", F.lit(None).cast(kind).alias("ranges"))
    passing = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "id", "label", "vector", "ranges")
    dealt = own.union(passing).repartition(blocks, "block").sortWithinPartitions("block", F.col("ranges").isNotNull())
    found = dealt.mapInArrow(_search(k, same_label), "anchor_id long, place long, id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """The ``negatives`` best vectors of other labels for each anchor and each of its
    ``positives`` best vectors of its own label, among those that score at least ``share``
    hundredths of the positive and no more than it.

    ``vectors`` has ``id``, ``label`` and ``vector``; ``is_anchor`` chooses by ``id``. All
    vectors that :func:`prepared` keeps must agree in size. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. An anchor without positives, or a positive without negatives in
    its range, gives no row.
    """
    rows = tables.staged(prepared(vectors), "labelled-vectors")
    count = rows.count()
    anchors = rows.filter(is_anchor)
    bounds = lambda least, most: F.struct(least.cast("long").alias("least"), most.cast("long").alias("most"))
    anything = F.array(*[bounds(F.lit(least), F.lit(most)) for least, most in ALL])
    found = tables.staged(best_scores(rows, anchors.withColumn("ranges", anything), positives, True, count), "positives")
    # Ranges lie in the order of the positives' ranks, so a place names its positive.
    least = F.ceil(F.col("score").cast("decimal(20,0)") * share / 100)
    own = found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", bounds(least, F.col("score")).alias("range")))).alias("of"))
    ranged = anchors.join(own, "id").select("id", "label", "vector", F.col("of.range").alias("ranges"))
    chosen = best_scores(rows, ranged, negatives, False, count)
    positive = found.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. The label of every seventh one is moved
    on to the next of ten first, so that labels and neighbourhoods disagree in part, as
    they do where people gave them."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = tables.read(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, F.col("id") % 100 == 0)
