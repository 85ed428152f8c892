"""Curated line lists: latest versions, idempotent merges, resume, and the
incremental series against a full rebuild."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.latest import split_repeated
from tallyframe.plans import curation, line_lists
from tallyframe.plans.population import build_province_population
from tallyframe.session import kept_dir
from tallyframe.sources.files import CSV_OPTIONS
from tallyframe.sources.store import DatasetStore, LoadTable
from tallyframe.streaming import line_list as stream_lines
from tests.shuffled import shuffled_bytes


def _folder() -> str:
    return tempfile.mkdtemp(prefix="tallyframe-curation-")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _halves(lines):
    cut = lines.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    return lines.filter(F.unix_micros("loaded_at") <= cut), lines.filter(F.unix_micros("loaded_at") > cut)


def test_upsert_is_order_free_and_takes_each_file_once(spark, odd):
    lines = spark.read.parquet(f"{odd}/case_lines.parquet").select(*curation.CASE_COLUMNS)
    early, late = _halves(lines)
    staged, root = _folder() + "/case_lines.parquet", _folder()
    # The older loads arrive last.
    late.coalesce(1).write.parquet(staged)
    assert curation.refresh(LoadTable(spark, root, lines.schema), spark.read.parquet(staged)) == 1
    early.repartition(3).write.mode("append").parquet(staged)
    # A new process opens the same table.
    again = LoadTable(spark, root, lines.schema)
    assert [curation.refresh(again, spark.read.parquet(staged)) for _ in range(2)] == [3, 0]
    assert _same(curation.latest_versions(again.read(), "case_id", curation.CASE_COLUMNS), curation.latest_versions(lines, "case_id"))
    assert again.read().count() == lines.count()


def test_a_load_cut_short_or_repeated_counts_once(spark):
    table = LoadTable(spark, _folder(), "k bigint, v bigint")
    load = lambda name, v="id": spark.range(10).selectExpr("id AS k", f"{v} AS v", f"'{name}' AS load")
    table.write(load("a"))
    # Made up for the test: some rows are written before a task fails.
    for _ in range(2):
        with pytest.raises(Exception, match="made-up failure"):
            table.write(load("b", "IF(id = 9, raise_error('made-up failure'), id)"))
    assert table.loads() == {"a"}
    table.write(load("b"))
    table.write(load("b", "2 * id"))
    assert table.loads() == {"a", "b"}
    assert {r.k: r.v for r in table.read().groupBy("k").agg(F.sum("v").alias("v")).collect()} == {k: 3 * k for k in range(10)}


def test_upsert_query_resumes_its_kept_table(spark, sf0001):
    first = curation.case_line_upsert(spark, sf0001)
    files = lambda: len(list(Path(kept_dir(spark, "loads_of_case_lines", f"{sf0001}/case_lines.parquet")).rglob("*.parquet")))
    n = files()
    assert _same(curation.case_line_upsert(spark, sf0001), first)
    assert files() == n > 0


def test_incremental_series_counts_late_and_replaced_files(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/case_lines.parquet")
    pages = spark.read.parquet(f"{sf0001}/population_pages.parquet")
    base = _folder()
    pages.write.parquet(f"{base}/population_pages.parquet")
    early, late = _halves(lines)
    some = lines.filter("province != 'Highmere'")
    # Older rows land after newer ones; then the table is replaced by one without a province.
    for rows, mode, whole in ((late, "append", late), (early, "append", lines), (some, "overwrite", some)):
        rows.coalesce(1).write.mode(mode).parquet(f"{base}/case_lines.parquet")
        spark.catalog.refreshByPath(f"{base}/case_lines.parquet")
        full = line_lists.province_series(line_lists.placed(whole, "date_report"), build_province_population(pages)).series
        for _ in range(2):
            assert _same(curation.incremental_series_refresh(spark, base), full)


def test_incremental_series_rewrites_only_touched_provinces(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/case_lines.parquet")
    pops = build_province_population(spark.read.parquet(f"{sf0001}/population_pages.parquet"))
    staged, root = _folder() + "/case_lines.parquet", _folder()
    state = curation.IncrementalProvinceSeries(spark, root, pops)
    lines.write.parquet(staged)
    everything = state.refresh(spark.read.parquet(staged))
    assert len(everything) > 5 and state.refresh(spark.read.parquet(staged)) == set()
    more = lines.filter("province = 'Highmere'").limit(5)
    more.write.mode("append").parquet(staged)
    # The run stops once the new file is counted; the next one finds the province.
    state.series.write = lambda rows: None
    assert state.refresh(spark.read.parquet(staged)) == {"Highmere"}
    resumed = curation.IncrementalProvinceSeries(spark, root, pops)
    assert resumed.refresh(spark.read.parquet(staged)) == {"Highmere"}
    assert resumed.watermark() == lines.agg(F.max("loaded_at")).first()[0]
    full = line_lists.province_series(line_lists.placed(lines.union(more), "date_report"), pops).series
    assert _same(resumed.read(), full)


def test_staged_csv_comes_back_as_it_was(spark):
    store = DatasetStore(spark, _folder())
    rows = [('say "hi"', "two\nlines", 1), ("", None, 2), (" a, b ", "'", 3)]
    path = store.write("d", spark.createDataFrame(rows, "a string, b string, n int"), "csv", "run1", **CSV_OPTIONS)
    store.commit("d", "run1", path, "csv", 3)
    assert sorted(map(tuple, store.read("d", "a string, b string, n int").collect()), key=lambda r: r[2]) == rows


def test_failed_dataset_keeps_previous_copy(spark):
    store = DatasetStore(spark, _folder())
    df = spark.createDataFrame([(1,)], "x int")
    path = store.write("d", df, "parquet", "run1")
    store.commit("d", "run1", path, "parquet", 1)
    try:
        store.write("d", spark.range(3).selectExpr("raise_error('made-up failure for the test') AS x"), "parquet", "run2")
    except Exception:
        pass
    assert [r["x"] for r in store.read("d").collect()] == [1]


def _long_lines(spark) -> str:
    """A made-up case list of 4,000 rows with 600 bytes of text each; every hundredth case
    comes as two copies and a later version."""
    text = lambda name: F.repeat(F.sha2(F.concat_ws("-", F.lit(name), "case_id"), 256), 3).alias(name)
    fixed = {"case_id": F.col("case_id"), "loaded_at": F.timestamp_seconds("case_id"), "case_source": text("case_source")}
    cases = spark.range(4000).withColumnRenamed("id", "case_id")
    lines = cases.select(*[fixed.get(c, text(c) if c in ("additional_info", "age", "sex") else F.lit(None).cast("string")).alias(c) for c in curation.CASE_COLUMNS])
    some = lines.filter("case_id % 100 = 0")
    later = some.withColumns({"loaded_at": F.expr("loaded_at + INTERVAL 1 DAY"), "age": F.lit("40")})
    base = _folder()
    lines.unionByName(some).unionByName(later).write.parquet(f"{base}/case_lines.parquet")
    return base


@pytest.mark.parametrize("query", [curation.case_line_upsert, stream_lines.stream_case_upsert, curation.case_line_dedup])
def test_rows_of_their_own_are_not_shuffled(spark, query):
    base = _long_lines(spark)
    got = query(spark, base)
    assert shuffled_bytes(got) < 4000 * 100
    lines = spark.read.parquet(f"{base}/case_lines.parquet")
    assert got.count() == (4040 if query is curation.case_line_dedup else 4000)
    assert _same(got, lines.distinct() if query is curation.case_line_dedup else curation.latest_versions(lines, "case_id"))


def test_split_leaves_no_repeated_key_among_single_rows(spark):
    rows = spark.range(20000).selectExpr("IF(id % 50 = 0, id % 1000, id) AS a", "IF(id % 3 = 0, NULL, 'x') AS b", "id AS c")
    single, repeated = split_repeated(rows, ["a", "b"])
    assert _same(single.unionByName(repeated), rows)
    assert single.count() == single.select("a", "b").distinct().count()
    assert single.join(repeated, (single.a == repeated.a) & single.b.eqNullSafe(repeated.b)).count() == 0
    assert repeated.count() < 600
