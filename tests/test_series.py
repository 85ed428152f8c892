"""Series semantics on small made-up feeds: differencing, filters, day axis."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import shape
from tallyframe.plans import feeds, line_lists, world
from tallyframe.plans.reported import report_store

DAY0 = datetime.date(2020, 3, 1)
# Cumulative values of four entities on consecutive days (one has a gap).
CURVES = {"A": [5, 5, 8], "B": [0, 10, 7, 9], "C": [2, None, 6, 7], "D": [4, 4, 4]}


def _wide(spark):
    days = [f"d_{(DAY0 + datetime.timedelta(i)):%Y_%m_%d}" for i in range(4)]
    rows = [(None, name, 1.0, 2.0, *(vals + [vals[-1]] * (4 - len(vals)))) for name, vals in CURVES.items()]
    schema = "province_state string, country_region string, latitude double, longitude double, " + ", ".join(f"{d} bigint" for d in days)
    return spark.createDataFrame(rows, schema)


def _pops(spark):
    return spark.createDataFrame([("A", 1000000), ("B", 0)], "country string, population long")


def test_wide_series_keeps_downward_corrections(spark):
    # The padding repeats the last value, so it adds no changes.
    got = world.world_series(_wide(spark), _pops(spark), aliases={}).series
    rows = {(r["country"], r["num_days"]): (r["count"], r["cumsum"]) for r in got.collect()}
    assert rows == {
        ("A", 0): (3, 8),
        ("B", 0): (10, 10),
        ("B", 1): (-3, 7),
        ("B", 2): (2, 9),
        ("C", 0): (-2, 0),
        ("C", 1): (6, 6),
        ("C", 2): (1, 7),
    }
    rates = {r["country"]: r["count_per_MM"] for r in got.filter(F.col("num_days") == 0).collect()}
    assert rates["A"] == 3.0 and rates["B"] is None and rates["C"] is None


def test_wide_series_unmatched_entities(spark):
    got = world.world_series(_wide(spark), _pops(spark), aliases={}).unmatched
    assert sorted(r[0] for r in got.collect()) == ["C"]


def _feed(spark):
    rows = []
    for name, vals in CURVES.items():
        for i, v in enumerate(vals):
            date = (DAY0 + datetime.timedelta(i)).strftime("%d-%m-%Y")
            rows.append((date, name, "P", "recovered", "NA" if v is None else str(v), None, None, datetime.datetime(2020, 4, 1)))
    schema = "report_date string, health_region string, province string, metric string, cumulative string, province_source string, source string, loaded_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_long_feed_drops_decreases_and_gaps(spark):
    latest = feeds.latest_values(feeds.typed_feed(_feed(spark)))
    got = feeds.increases(latest, "recovered")
    rows = {(r["health_region"], r["num_days"]): (r["count"], r["cumsum"]) for r in got.collect()}
    assert rows == {("A", 0): (3, 8), ("B", 0): (10, 10), ("B", 2): (2, 9), ("C", 0): (1, 7)}


def test_feed_latest_load_wins_then_larger_value(spark):
    t1, t2 = datetime.datetime(2020, 4, 1), datetime.datetime(2020, 4, 2)
    rows = [
        ("01-03-2020", "R", "P", "testing", "5", None, None, t1),
        ("01-03-2020", "R", "P", "testing", "3", None, None, t2),
        ("02-03-2020", "R", "P", "testing", "NA", None, None, t2),
        ("02-03-2020", "R", "P", "testing", "9*", None, None, t2),
        ("03-03-2020", "R", "P", "testing", "NA", None, None, t1),
        ("31-02-2020", "R", "P", "testing", "1", None, None, t1),
    ]
    schema = "report_date string, health_region string, province string, metric string, cumulative string, province_source string, source string, loaded_at timestamp"
    latest = feeds.latest_values(feeds.typed_feed(spark.createDataFrame(rows, schema)))
    got = {r["date"].day: (r["value"], r["revised"]) for r in latest.collect()}
    assert got == {1: (3, False), 2: (9, True), 3: (None, False)}


def _lines(spark, rows):
    schema = "case_id long, date_report string, province string, age string, loaded_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_age_series_runs_per_band_and_day_axis_per_province(spark):
    # Deaths of one province on five days, as in a published excerpt.
    entries = [("19-03-2020", "60-69", 1), ("24-03-2020", "80-89", 1), ("29-03-2020", "80-89", 1),
               ("30-03-2020", "30-39", 1), ("30-03-2020", "50-59", 1), ("30-03-2020", "70-79", 1), ("30-03-2020", "80-89", 2)]
    rows, n = [], 0
    for date, age, k in entries:
        for _ in range(k):
            n += 1
            rows.append((n, date, "Alberta", age, datetime.datetime(2020, 4, 1)))
    placed = line_lists.placed(_lines(spark, rows), "date_report", aliases=None, keep=("age",))
    got = sorted(tuple(r) for r in line_lists.age_series(placed).select("date_str", "age", "num_days", "count", "cumsum").collect())
    assert got == [
        ("2020-03-19", "60-69", 0, 1, 1),
        ("2020-03-24", "80-89", 5, 1, 1),
        ("2020-03-29", "80-89", 10, 1, 2),
        ("2020-03-30", "30-39", 11, 1, 1),
        ("2020-03-30", "50-59", 11, 1, 1),
        ("2020-03-30", "70-79", 11, 1, 1),
        ("2020-03-30", "80-89", 11, 2, 4),
    ]


def test_province_series_sets_aside_unplaceable_rows(spark):
    t = datetime.datetime(2020, 4, 1)
    rows = [
        (1, "01-03-2020", "NT", None, t),
        (1, "01-03-2020", "NT", None, t),  # an exact repeat counts
        (2, "02-03-2020", "North Tessary", None, t),
        (3, "02-03-2020", "North Tessary ", None, t),  # its own province
        (4, "31-02-2020", "NT", None, t),
        (5, "05-03-2020", None, None, t),
        (6, None, "NT", None, t),
    ]
    lines = _lines(spark, rows)
    pops = spark.createDataFrame([("North Tessary", 2000000)], "province string, population long")
    result = line_lists.province_series(line_lists.placed(lines, "date_report"), pops)
    got = sorted(tuple(r) for r in result.series.select("province", "num_days", "count", "cumsum", "cumsum_per_MM").collect())
    assert got == [("North Tessary", 0, 2, 2, 1.0), ("North Tessary", 1, 1, 3, 1.5), ("North Tessary ", 0, 1, 1, None)]
    assert [r[0] for r in result.unmatched.collect()] == ["North Tessary "]
    reasons = sorted((r["case_id"], r["reason"]) for r in line_lists.quarantine(lines, "date_report", "case_id").collect())
    assert reasons == [(4, "bad_date"), (5, "no_province"), (6, "bad_date")]


def test_last_cumsum_equals_placed_rows(spark, sf001):
    s = line_lists.province_cases_series(spark, sf001)
    last = s.groupBy("province").agg(F.max_by("cumsum", "date").alias("c"))
    placed = line_lists.placed(spark.read.parquet(f"{sf001}/case_lines.parquet"), "date_report")
    counts = placed.groupBy("province").count()
    bad = last.join(counts, "province", "full").filter(~(F.col("c") == F.col("count")))
    assert bad.count() == 0
    assert s.filter(F.col("num_days") < 0).count() == 0


def test_bands_sum_to_unaliased_daily_counts(spark, odd):
    by_age = line_lists.province_cases_by_age(spark, odd).groupBy("province", "date").agg(F.sum("count").alias("n"))
    placed = line_lists.placed(spark.read.parquet(f"{odd}/case_lines.parquet"), "date_report", aliases=None)
    daily = placed.groupBy("province", "date").count()
    assert by_age.join(daily, ["province", "date"], "full").filter(~(F.col("n") == F.col("count"))).count() == 0


def test_result_ignores_input_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/case_lines.parquet")
    pops = spark.createDataFrame([("Highmere", 14200000)], "province string, population long")
    a = line_lists.province_series(line_lists.placed(lines, "date_report"), pops).series
    b = line_lists.province_series(line_lists.placed(lines.repartition(13, "case_id"), "date_report"), pops).series
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reports_are_kept_beside_a_series(spark, odd):
    line_lists.province_deaths_series(spark, odd)
    lines = spark.read.parquet(f"{odd}/death_lines.parquet")
    kept = report_store(spark).read("province_deaths_series/set_aside")
    assert kept.count() == line_lists.quarantine(lines, "date_death_report", "death_id").count() > 0
    assert report_store(spark).read("province_deaths_series/unmatched").columns == ["province"]


def test_typed_feed_is_written_with_its_null_counts(spark, odd):
    typed = feeds.feed_typed_load(spark, odd)
    counts = report_store(spark).read("feed_typed_load/counts").first()
    assert counts.null_dates == typed.filter("date IS NULL").count() > 0
    assert counts.null_values == typed.filter("value IS NULL").count() > 0


def test_day_columns_in_either_layout(spark):
    assert shape.day_columns(spark.createDataFrame([(1, 2, 3)], "a int, `1/22/20` int, d_2020_01_23 int")) == ["1/22/20", "d_2020_01_23"]
    with pytest.raises(ValueError, match="no column names a day"):
        shape.day_columns(spark.range(1))
