"""Comparisons, revisions, alerts and back-tests on small tables made up for each case."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.series import carried_forward
from tallyframe.plans import comparison, from_sheets, models, monitoring, revisions
from tallyframe.session import output_dir
from tallyframe.sources.store import DatasetStore

DAY = datetime.date


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_values_are_carried_to_the_next_row_and_to_the_end(spark):
    df = spark.createDataFrame([("a", 0, 5), ("a", 3, 7), ("b", 2, None)], "k string, n long, v long")
    assert rows(carried_forward(df, "k", "n")) == [("a", 0, 5), ("a", 1, 5), ("a", 2, 5), ("a", 3, 7), ("b", 2, None)]
    assert rows(carried_forward(df, "k", "n", last=F.lit(4)))[3:] == [("a", 3, 7), ("a", 4, 7), ("b", 2, None), ("b", 3, None), ("b", 4, None)]


def test_standing_counts_lower_peers_and_takes_the_middle(spark):
    schema = "level string, name string, num_days long, value double"
    subjects = spark.createDataFrame([("province", "P", 0, 2.0), ("province", "P", 2, 9.0), ("province", "Q", 0, None)], schema)
    peers = spark.createDataFrame([("A", 0, 1.0), ("B", 0, 2.0), ("B", 1, 4.0), ("C", 0, None)], "name string, num_days long, value double")
    found = comparison.standing(subjects, peers).select("name", "num_days", "value", "n_countries", "n_below", "country_median")
    assert rows(found) == [("P", 0, 2.0, 2, 1, 1.5), ("P", 1, 2.0, 1, 0, 4.0), ("P", 2, 9.0, 0, 0, None)]


def _lines(spark, values):
    return spark.createDataFrame(
        [(i, date, province, datetime.datetime(*loaded, tzinfo=datetime.timezone.utc)) for i, date, province, loaded in values],
        "case_id long, date_report string, province string, loaded_at timestamp",
    )


def test_vintages_withdraw_and_enter_revised_cases(spark):
    lines = _lines(spark, [
        (1, "01-03-2020", "NT", (2020, 3, 1)), (1, "01-03-2020", "NT", (2020, 3, 1)), (1, "02-03-2020", "NT", (2020, 3, 5)),
        (1, "02-03-2020", "Highmere", (2020, 5, 31, 23, 59)), (2, "02-03-2020", "Highmere", (2020, 4, 1)), (2, "bad", "Highmere", (2020, 5, 2)),
    ])
    march, april, may, second = DAY(2020, 3, 31), DAY(2020, 4, 30), DAY(2020, 5, 31), DAY(2020, 3, 2)
    expected = [(march, "North Tessary", second, 1, 1), (april, "Highmere", second, 1, 1), (may, "North Tessary", second, 0, -1)]
    assert rows(revisions.vintages(lines, "case_id", "date_report")) == sorted(expected, key=str)
    earlier = revisions.vintages(lines.filter("loaded_at < '2020-05-01'"), "case_id", "date_report")
    assert rows(earlier) == sorted(expected[:2], key=str)


def test_change_log_tells_null_from_empty_and_logs_a_return(spark):
    values = [(1, None, "A", (2020, 1, 1)), (1, "", "A", (2020, 1, 2)), (1, None, "A", (2020, 1, 3)), (1, None, "A", (2020, 1, 3)), (2, "x", "B", (2020, 1, 1))]
    found = revisions.field_changes(_lines(spark, values), "case_id").select("record_id", "field", "old_value", "new_value", F.dayofmonth("loaded_at"))
    assert rows(found) == sorted([(1, "date_report", None, "", 2), (1, "date_report", "", None, 3)], key=str)


def test_a_count_equal_to_the_threshold_is_no_alert(spark):
    start = DAY(2020, 1, 1)
    # Seven counts with a mean of 2 and a deviation of 1 give a threshold of exactly 5.
    week = [1, 1, 1, 3, 3, 3, 2, 1, 1]
    counts = {"equal": [*week, 5], "above": [*week, 6], "even": [4] * 10, "few": [0] * 9 + [2, 3], "early": [1, 90]}
    daily = [(name, start + datetime.timedelta(i), n) for name, own in counts.items() for i, n in enumerate(own) if n or not i]
    found = monitoring.unusual_days(spark.createDataFrame(daily, "r string, date date, count long"), "r")
    got = {(r.r, (r.date - start).days): (r.expected, r.threshold) for r in found.collect()}
    assert got == {("above", 9): (2, 5), ("few", 10): (0, 0)}


def test_forecasts_see_nothing_after_their_origin(spark, sf001):
    first = DAY(2020, 1, 1)
    daily = [(p, first + datetime.timedelta(i), 20 + (i * k) % 7) for k, p in ((1, "A"), (3, "B")) for i in range(150)]
    schema = "province string, date date, count long"
    told = models.backtest(spark.createDataFrame(daily, schema)).persist()
    assert {r.origin for r in told.collect()} == {DAY(2020, 3, 1), DAY(2020, 4, 1), DAY(2020, 5, 1)}
    changed = [(p, date, n * 50 if date >= DAY(2020, 4, 1) else n) for p, date, n in daily]
    other = models.backtest(spark.createDataFrame(changed, schema))
    blind = ["province", "origin", "date", "forecast", "baseline"]
    until = F.col("origin") <= DAY(2020, 4, 1)
    assert rows(told.filter(until).select(*blind)) == rows(other.filter(until).select(*blind))
    assert told.count() == 2 * 3 * 14 and told.filter("forecast IS NULL OR forecast < 0").count() == 0

    errors = models.forecast_backtest(spark, sf001).agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("baseline") - F.col("actual")))).first()
    assert 0 < errors[0] <= 1.1 * errors[1]


@pytest.fixture
def grid(spark):
    """Made-up sheets with quotes and line breaks, and one without a date column."""
    header = ["id", "province", "2. date_report", "age", "note"]
    data = [["1", "NT", "01-03-2020", "20-29", 'a "note",\nover two lines'], ["2", "NA", "01-03-2020"], ["3", "Highmere", "02-03-2020", "", "NA"]]
    sheets = {"Cases": [header, *data], "Mortality": [["province", "age"], ["NT", "20-29"]], "Recovered": [["date_recovered", "province", "cumulative_recovered"]]}
    sheets["Recovered"] += [["01-03-2020", "NT", "5"], ["02-03-2020", "NT", "9"], ["02-03-2020", "North Tessary", "8"], ["03-03-2020", "NT", "NA"]]
    return spark.createDataFrame([(name, i, cells) for name, own in sheets.items() for i, cells in enumerate(own, 3)], "sheet string, row_idx long, cells array<string>")


def test_datasets_come_from_the_sheets_copies(spark, grid, sf0001, tmp_path):
    grid.write.parquet(str(tmp_path / "sheet_grid.parquet"))
    spark.read.parquet(f"{sf0001}/population_pages.parquet").write.parquet(str(tmp_path / "population_pages.parquet"))
    found = from_sheets.publish_from_sheets(spark, str(tmp_path)).select("dataset", "province", "date", "age", "count", "cumsum")
    first, second = DAY(2020, 3, 1), DAY(2020, 3, 2)
    assert rows(found) == sorted([
        ("cases", "North Tessary", first, "all", 1, 1), ("cases", "Highmere", second, "all", 1, 1),
        ("cases_by_age", "NT", first, "20-29", 1, 1), ("cases_by_age", "Highmere", second, "N/A", 1, 1),
        ("recovered", "North Tessary", second, "all", 4, 9),
    ], key=str)
    store = DatasetStore(spark, f"{output_dir(spark)}/staged")
    copy = {row["id"]: row for row in from_sheets.sheet_copy(spark, store, "Cases").collect()}
    assert copy["1"]["note"] == 'a "note",\nover two lines' and copy["2"]["province"] is None and copy["3"]["note"] is None
    reasons = spark.read.parquet(f"{store.root}/_outcomes").filter("NOT ok AND name LIKE 'deaths%' AND reason LIKE '%date column%'")
    assert reasons.select("name").distinct().count() == 2
