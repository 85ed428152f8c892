"""Published records and staging outcomes."""

from __future__ import annotations

import datetime
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tallyframe.plans import line_lists, publish, sheets
from tallyframe.sources.files import json_records
from tests.shuffled import shuffled_bytes


def test_json_records_keep_nulls_and_use_epoch_millis(spark, tmp_path):
    df = spark.createDataFrame(
        [("A", datetime.date(2020, 3, 19), 1.23456789012345, None)], "p string, date date, r double, s double"
    )
    out = str(tmp_path / "records")
    json_records(df).write.options(ignoreNullFields=False).json(out)
    lines = [json.loads(line) for f in Path(out).glob("part-*") for line in f.read_text().splitlines()]
    assert lines == [{"p": "A", "date": 1584576000000, "r": 1.2345678901, "s": None}]


def test_json_export_round_trip(spark, sf0001):
    back = publish.json_records_export(spark, sf0001)
    series = line_lists.province_cases_series(spark, sf0001)
    assert back.count() == series.count()
    assert back.filter(F.col("count_per_MM").isNull()).count() == series.filter(F.col("count_per_MM").isNull()).count()


def test_publish_all_reports_eight_datasets(spark, sf0001):
    rows = {r["dataset"]: r["n_rows"] for r in publish.publish_all(spark, sf0001).collect()}
    assert set(rows) == set(publish.ALL_DATASETS)
    assert rows["province_cases_series"] == line_lists.province_cases_series(spark, sf0001).count()
    assert rows["world_deaths_series"] > 0


def _without(source: str, missing: str, **replaced) -> str:
    """A copy of a data folder that lacks one table and holds others in a changed form."""
    folder = tempfile.mkdtemp(prefix="feeds-")
    for file in Path(source).glob("*.parquet"):
        if file.stem in replaced:
            replaced[file.stem].write.parquet(f"{folder}/{file.name}")
        elif file.stem != missing:
            (Path(folder) / file.name).symlink_to(file)
    return folder


def test_failing_feeds_leave_the_other_datasets_alone(spark, sf0001):
    publish.publish_world(spark, sf0001)
    before = publish._store(spark).current_path("world_deaths_series")
    # Made up for the test: a count that is no number, and a table that isn't there.
    spoilt = spark.read.parquet(f"{sf0001}/world_recovered.parquet").withColumn("d_2020_02_01", F.lit("many"))
    folder = _without(sf0001, "world_deaths", world_recovered=spoilt)
    rows = {r["dataset"]: r["n_rows"] for r in publish.publish_all(spark, folder).collect()}
    assert {name for name, n in rows.items() if n is None} == {"world_deaths_series", "world_recovered_series"}
    assert len(rows) == 8
    store = publish._store(spark)
    assert store.current_path("world_deaths_series") == before
    reasons = spark.read.parquet(f"{store.root}/_outcomes").filter("NOT ok").select("name", "reason").distinct().collect()
    assert {r.name for r in reasons} >= {"world_deaths_series", "world_recovered_series"} and all(r.reason for r in reasons)
    steps = publish.scheduled_refresh(spark, folder).collect()
    assert {r.step for r in steps} == {"sheets", "world_feeds", "publish"}
    assert sum(r.step == "publish" for r in steps) == 8
    assert {r.item for r in steps if r.step == "world_feeds" and not r.ok} == {"deaths"}


def test_sheets_without_header_fail_alone(spark, sf0001):
    rows = {r["sheet"]: (r["ok"], r["n_rows"]) for r in sheets.refresh_sheet_feeds(spark, sf0001).collect()}
    assert "Codebook" not in rows and "Contributors" not in rows
    assert rows["Notes"] == (False, None)
    assert rows["Cases"][0] is True


def test_published_records_are_sorted_across_part_files(spark, sf0001):
    rows = {r["dataset"]: r["n_rows"] for r in publish.publish_provinces(spark, sf0001).collect()}
    store = publish._store(spark)
    for name in ("province_cases_by_age", "recovered_series"):
        path, _ = store.current_path(name)
        parts = sorted(Path(path.removeprefix("file:")).glob("part-*"))
        records = [json.loads(line) for f in parts for line in f.read_text().splitlines()]
        assert len(records) == rows[name]
        # Entity (the first field), date, then the band when there is one.
        keys = [(next(iter(r.values())), r["date"], r.get("age", "")) for r in records]
        assert keys == sorted(keys)


def test_profile_of_long_sheets_moves_no_cells(spark):
    """A made-up sheet of 5,000 rows beside one without a header."""
    base = tempfile.mkdtemp(prefix="tallyframe-sheets-")
    cells = F.expr("CASE WHEN sheet = 'Long' AND row_idx = 3 THEN array('a', '', 'c') WHEN row_idx % 10 = 0 THEN array('x') ELSE array(sha2(CAST(row_idx AS STRING), 256), 'y', 'z') END")
    rows = spark.range(5000).selectExpr("'Long' AS sheet", "CAST(id AS INT) AS row_idx").union(spark.createDataFrame([("Bare", 0), ("Bare", 4)], "sheet string, row_idx int"))
    rows.withColumn("cells", cells).write.parquet(f"{base}/sheet_grid.parquet")
    # As for tables that are too large to broadcast.
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        profile = sheets.sheet_profile(spark, base)
        assert shuffled_bytes(profile) < 10000
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, profile.collect())) == [("Bare", 2, False, None, None, 1, None, 3), ("Long", 5000, True, 3, 1, 4996, 499, 3)]
