"""HTML table cells and the population tables, on pages made up for the test."""

from __future__ import annotations

import datetime

import pytest

from tallyframe.plans import population
from tallyframe.sources.html import page_cells, table_cells

PAGE = """<html><body>
<table class="infobox"><tr><th>Total</th><td>1,000</td></tr></table>
<table id="main" class="wikitable sortable">
<tr><th rowspan="2">Country</th><th rowspan="2">Region</th><th rowspan="2">Sub</th><th colspan="2">Population</th></tr>
<tr><th>2018</th><th>2019</th></tr>
<tr><td>Aland[a] &amp; co</td><td rowspan="2">North</td><td>N1</td><td>1,000</td><td>1,100</td></tr>
<tr><td>Bryn\u00a0[note 2]</td><td>N2</td><td>2,000</td><td>2,200</td></tr>
<tr><td colspan="2">World</td><td>-</td><td>3,000</td><td>3,300</td></tr>
</table>
<p>No table here</p>
</body></html>"""


def test_spans_expand_to_every_position():
    cells = {(t, r, c): (h, x) for _, t, _, _, r, c, h, x in page_cells(1, PAGE)}
    assert cells[(0, 0, 1)] == (False, "1,000")
    assert cells[(1, 1, 0)] == (True, "Country")  # rowspan from the row above
    assert cells[(1, 1, 3)] == (True, "2018")
    assert cells[(1, 3, 1)] == (False, "North")  # rowspan into the next data row
    assert cells[(1, 3, 3)] == (False, "2,000")
    assert cells[(1, 4, 0)] == cells[(1, 4, 1)] == (False, "World")  # colspan
    assert cells[(1, 2, 0)] == (False, "Aland[a] & co")  # entities decoded
    assert cells[(1, 3, 0)] == (False, "Bryn [note 2]")
    assert max(r for (t, r, c) in cells if t == 1) == 4


def test_row_span_reaches_the_end_of_a_long_table():
    for span in (0, 70_000):
        html = f"<table><tr><td rowspan={span}>all</td></tr>" + "<tr></tr>" * 69_999 + "</table>"
        assert sum(text == "all" for *_, text in page_cells(1, html)) == 70_000


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp")


def test_country_population_from_latest_fetch(spark):
    old = PAGE.replace("1,100", "9").replace("2,200", "9")
    page = PAGE.replace("World</td>", "World</td>").replace("</table>\n<p>", "<tr><td>Drovania</td><td>X</td><td>Y</td><td>1</td><td>5,000,000</td></tr></table>\n<p>")
    rows = [
        (1, population.COUNTRY_PAGE_URL, old, datetime.datetime(2020, 1, 1)),
        (2, population.COUNTRY_PAGE_URL, page, datetime.datetime(2021, 1, 1)),
        (3, "https://wiki.example/other", PAGE, datetime.datetime(2022, 1, 1)),
    ]
    got = dict(population.build_country_population(spark, _pages(spark, rows)).collect())
    assert got["Aland & co"] == 1100
    assert got["Bryn"] == 2200
    assert got["World"] == 3300  # the first cell of a spanned row
    assert got["Drovania"] == 5_000_000 - 1_644_302
    assert got["Kelsia"] == 1_644_302 and got["MV Coral Lantern"] == 2811


def test_country_population_requires_the_parent(spark):
    rows = [(1, population.COUNTRY_PAGE_URL, PAGE, datetime.datetime(2020, 1, 1))]
    with pytest.raises(ValueError, match="Drovania"):
        population.build_country_population(spark, _pages(spark, rows))


def test_province_population_picks_sortable_table(spark):
    html = """<table class="wikitable"><tr><th>a</th></tr><tr><td>x</td><td>1</td><td>2</td><td>3</td></tr></table>
    <table class="wikitable sortable"><tr><th>Rank</th><th>Name</th><th>Pop</th><th>Share</th><th>Area</th></tr>
    <tr><td>1</td><td>Highmere</td><td>14,200,000</td><td>33%</td><td>7</td></tr>
    <tr><td></td><td>Total</td><td>n/a</td><td>100%</td><td></td></tr></table>"""
    rows = [(5, population.PROVINCE_PAGE_URL, html, datetime.datetime(2021, 1, 1))]
    got = dict(population.build_province_population(_pages(spark, rows)).collect())
    assert got == {"Highmere": 14_200_000, "Total": None}


def test_pages_without_tables_add_no_cells(spark):
    rows = [(1, "u", "<p>none</p>", datetime.datetime(2021, 1, 1)), (2, "v", None, datetime.datetime(2021, 1, 1))]
    assert table_cells(_pages(spark, rows)).count() == 0
