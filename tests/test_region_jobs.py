"""Health-region jobs on tiny made-up tables: alias matching, the province
roll-up of recoveries and weekly positivity per region."""

from __future__ import annotations

import datetime
import tempfile

from tallyframe.plans import audits, feeds, reports

T0 = datetime.datetime(2020, 4, 1, 12)
REGIONS = [
    (1, "North Zone", "Alpha", 1000, T0),
    (2, "Lake  District", "Alpha", 2000, T0),
    # Two names that differ only in case: a folded match cannot choose.
    (3, "Twin Zone", "Beta", 500, T0),
    (4, "TWIN ZONE", "Beta", 500, T0),
    (5, "East Zone", "Beta", 700, T0),
]
# A made-up province page: the population is the third cell from the end.
PROVINCE_PAGE = """<html><body><table class="wikitable sortable">
<tr><th>Rank</th><th>Province</th><th>Population</th><th>Share</th><th>Seats</th></tr>
<tr><td>1</td><td>Alpha</td><td>2,000,000</td><td>60%</td><td>10</td></tr>
<tr><td>-</td><td>Total</td><td>2,000,000</td><td>100%</td><td>10</td></tr>
</table></body></html>"""
REGION_SCHEMA = "hr_id bigint, hr_name string, province string, population bigint, updated_at timestamp"


def _folder(spark, cases, deaths, feed) -> str:
    base = tempfile.mkdtemp(prefix="tallyframe-regions-")
    spark.createDataFrame(REGIONS, REGION_SCHEMA).write.parquet(f"{base}/health_regions.parquet")
    spark.createDataFrame(cases, "health_region string, date_report string").write.parquet(f"{base}/case_lines.parquet")
    spark.createDataFrame(deaths, "health_region string").write.parquet(f"{base}/death_lines.parquet")
    feed_schema = (
        "report_date string, health_region string, province string, metric string, cumulative string, loaded_at timestamp"
    )
    spark.createDataFrame(feed, feed_schema).write.parquet(f"{base}/cumulative_feed.parquet")
    page = [(1, "https://wiki.example/Population_by_province", PROVINCE_PAGE, T0)]
    spark.createDataFrame(page, "page_id bigint, url string, html string, fetched_at timestamp").write.parquet(
        f"{base}/population_pages.parquet"
    )
    return base


def test_region_alias_audit_matches(spark):
    cases = [
        ("North Zone", "01-04-2020"),
        ("north zone ", "01-04-2020"),
        ("Lake District", "02-04-2020"),
        ("twin zone", "02-04-2020"),
        ("Not Reported", "02-04-2020"),
        (None, "02-04-2020"),
        ("Nowhere", "03-04-2020"),
    ]
    deaths = [("North Zone",), ("north zone ",), (None,)]
    feed = [("01-04-2020", "East Zone", "Beta", "recovered", "3", T0)]
    base = _folder(spark, cases, deaths, feed)
    got = {r["health_region_raw"]: r.asDict() for r in audits.region_alias_audit(spark, base).collect()}
    assert len(got) == 8
    assert (got["North Zone"]["match"], got["North Zone"]["province"]) == ("exact", "Alpha")
    assert (got["north zone "]["match"], got["north zone "]["health_region"]) == ("folded", "North Zone")
    assert (got["Lake District"]["match"], got["Lake District"]["health_region"]) == ("folded", "Lake  District")
    assert (got["twin zone"]["match"], got["twin zone"]["health_region"]) == ("ambiguous", None)
    assert got["Nowhere"]["match"] == got["Not Reported"]["match"] == got[None]["match"] == "none"
    assert (got["North Zone"]["n_case_rows"], got["North Zone"]["n_death_rows"]) == (1, 1)
    assert (got[None]["n_case_rows"], got[None]["n_death_rows"], got[None]["n_feed_rows"]) == (1, 1, 0)
    assert got["East Zone"]["n_feed_rows"] == 1 and got["East Zone"]["n_case_rows"] == 0


def test_recoveries_roll_up_by_region_increases(spark):
    feed = [
        # North Zone: 2 -> 5 (+3) -> 4 (a correction, left out) -> 9 (+5)
        ("01-04-2020", "North Zone", "Alpha", "recovered", "2", T0),
        ("02-04-2020", "North Zone", "Alpha", "recovered", "5", T0),
        ("03-04-2020", "North Zone", "Alpha", "recovered", "4*", T0),
        ("04-04-2020", "North Zone", "Alpha", "recovered", "9", T0),
        # Lake District reports every other day: 1 -> 4 (+3 on the 3rd)
        ("01-04-2020", "Lake  District", "Alpha", "recovered", "1", T0),
        ("03-04-2020", "Lake  District", "Alpha", "recovered", "4", T0),
        # A later load revises the 3rd upwards.
        ("03-04-2020", "Lake  District", "Alpha", "recovered", "6", T0 + datetime.timedelta(days=1)),
        # Testing rows do not count as recoveries.
        ("02-04-2020", "North Zone", "Alpha", "testing", "100", T0),
    ]
    base = _folder(spark, [], [], feed)
    rows = feeds.recovered_series_by_province(spark, base).orderBy("date").collect()
    got = [(r["province"], r["date"].isoformat(), r["count"], r["cumsum"], r["num_days"]) for r in rows]
    assert got == [
        ("Alpha", "2020-04-02", 3, 3, 0),
        ("Alpha", "2020-04-03", 5, 8, 1),
        ("Alpha", "2020-04-04", 5, 13, 2),
    ]
    assert [r["cumsum_per_MM"] for r in rows] == [1.5, 4.0, 6.5]


def test_positivity_per_region_and_week(spark):
    cases = [
        ("North Zone", "30-03-2020"),  # Monday
        ("North Zone", "05-04-2020"),  # Sunday of the same week
        ("North Zone", "06-04-2020"),  # next Monday
        ("Not Reported", "06-04-2020"),
        ("East Zone", "31-02-2020"),  # not a date
    ]
    feed = [
        ("29-03-2020", "North Zone", "Alpha", "testing", "10", T0),
        ("31-03-2020", "North Zone", "Alpha", "testing", "30", T0),
        ("02-04-2020", "North Zone", "Alpha", "testing", "50", T0),
        ("31-03-2020", "East Zone", "Beta", "testing", "5", T0),
        ("01-04-2020", "East Zone", "Beta", "testing", "8", T0),
    ]
    base = _folder(spark, cases, [], feed)
    rows = reports.testing_positivity_by_region(spark, base).collect()
    got = {(r["health_region"], r["week_start"].isoformat()): (r["cases"], r["tests"], r["positivity"]) for r in rows}
    assert got == {
        ("North Zone", "2020-03-30"): (2, 40, 0.05),
        ("North Zone", "2020-04-06"): (1, 0, None),
        ("East Zone", "2020-03-30"): (0, 3, 0.0),
    }
