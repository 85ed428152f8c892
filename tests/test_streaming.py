"""Streaming jobs over load files staged from the tables, with a restart."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tallyframe.plans import curation, feeds, line_lists
from tallyframe.streaming import feed as stream_feed
from tallyframe.streaming import line_list as stream_lines


def _stage_loads(spark, source: str, table: str, n_loads: int) -> tuple[str, str]:
    """Write the table as ``n_loads`` files cut by ``loaded_at``: the first
    load into ``landing`` now and the rest into ``later`` to be moved in."""
    lines = spark.read.parquet(source)
    cuts = curation.load_boundaries(lines, n_loads)
    landing, later = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="later-")
    lower = None
    for i, cut in enumerate(cuts + [None]):
        part = lines
        if lower is not None:
            part = part.filter(F.col("loaded_at") > F.lit(lower))
        if cut is not None:
            part = part.filter(F.col("loaded_at") <= F.lit(cut))
        out = tempfile.mkdtemp(prefix="load-")
        part.coalesce(1).write.mode("overwrite").parquet(out)
        target = Path(landing if i == 0 else later) / f"{table}-{i:03d}.parquet"
        shutil.copy(next(Path(out).glob("part-*.parquet")), target)
        lower = cut
    return landing, later


def _arrive(later: str, landing: str) -> None:
    for f in sorted(Path(later).glob("*.parquet")):
        shutil.move(str(f), str(Path(landing) / f.name))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_case_counts_survive_a_restart(spark, sf0001):
    landing, later = _stage_loads(spark, f"{sf0001}/case_lines.parquet", "case_lines", 3)
    root = tempfile.mkdtemp(prefix="stream-")
    stream_lines.maintain_case_counts(spark, _stream(spark, landing, "case_lines"), root)
    _arrive(later, landing)
    # A new query on the same checkpoint picks up only the new files.
    got = stream_lines.maintain_case_counts(spark, _stream(spark, landing, "case_lines"), root)
    expected = line_lists.province_cases_series(spark, sf0001).select("province", "date", "count")
    assert _same(got, expected)


def _stream(spark, folder, table):
    from tallyframe.streaming.sinks import table_stream

    return table_stream(spark, folder, table)


def test_case_upsert_stream_equals_batch_upsert(spark, sf0001):
    landing, later = _stage_loads(spark, f"{sf0001}/case_lines.parquet", "case_lines", 3)
    _arrive(later, landing)
    root = tempfile.mkdtemp(prefix="stream-")
    got = stream_lines.maintain_case_upsert(spark, _stream(spark, landing, "case_lines"), root)
    lines = spark.read.parquet(f"{sf0001}/case_lines.parquet").select(*curation.CASE_COLUMNS)
    assert _same(got, curation.latest_versions(lines, "case_id"))


def test_stream_reads_a_folder_of_part_files(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/case_lines.parquet")
    base = tempfile.mkdtemp(prefix="parts-")
    lines.repartition(5).write.parquet(f"{base}/case_lines.parquet")
    expected = line_lists.province_cases_series(spark, sf0001).select("province", "date", "count")
    assert _same(stream_lines.stream_case_counts(spark, base), expected)
    # More part files land; the next run adds them to what it kept.
    lines.limit(50).write.mode("append").parquet(f"{base}/case_lines.parquet")
    again = stream_lines.stream_case_counts(spark, base)
    assert again.agg(F.sum("count")).first()[0] > expected.agg(F.sum("count")).first()[0]


def test_feed_latest_stream_equals_batch(spark, sf0001):
    landing, later = _stage_loads(spark, f"{sf0001}/cumulative_feed.parquet", "cumulative_feed", 2)
    root = tempfile.mkdtemp(prefix="stream-")
    stream_feed.maintain_feed_latest(spark, _stream(spark, landing, "cumulative_feed"), root)
    _arrive(later, landing)
    got = stream_feed.maintain_feed_latest(spark, _stream(spark, landing, "cumulative_feed"), root)
    typed = feeds.typed_feed(spark.read.parquet(f"{sf0001}/cumulative_feed.parquet"))
    expected = feeds.latest_values(typed).select(*stream_feed.LATEST_COLUMNS)
    assert _same(got, expected)


def test_late_arrivals_count_every_row(spark, sf0001):
    landing, later = _stage_loads(spark, f"{sf0001}/case_lines.parquet", "case_lines", 2)
    _arrive(later, landing)
    got = stream_lines.maintain_late_arrivals(spark, _stream(spark, landing, "case_lines"), tempfile.mkdtemp(prefix="stream-"))
    total = spark.read.parquet(f"{sf0001}/case_lines.parquet").count()
    assert got.agg(F.sum("n_rows")).first()[0] == total
    assert got.filter(F.col("n_late") + F.col("n_bad_date") > F.col("n_rows")).count() == 0
