"""Corrected series, waves, nearby cases, risks, releases and name suggestions on made-up rows."""

from __future__ import annotations

import collections
import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import corrected, outcomes, release, suggestions, waves
from tallyframe.plans.reported import report_store

DAY = datetime.date
START = DAY(2020, 1, 1)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_corrections_lower_the_days_before_them_whatever_the_column_order(spark):
    columns = ["country_region", "d_2020_01_03", "d_2020_01_01", "d_2020_01_04", "d_2020_01_02"]
    wide = spark.createDataFrame([("Talvoria*", 9, None, 6, 8), ("Talvoria", None, 1, None, None), ("Talvoria", None, 1, None, None), ("B", None, None, None, None)],
                                 "country_region string, " + ", ".join(f"{c} long" for c in columns[1:]))
    found = corrected.corrected_daily(wide).select("country", F.dayofmonth("date"), "cumsum", "count")
    assert rows(found) == sorted([("Talvoria", 1, 2, 0), ("Talvoria", 2, 8, 6), ("Talvoria", 3, 8, 0), ("Talvoria", 4, 8, 0), *[("B", i, 0, 0) for i in range(1, 5)]], key=str)
    assert corrected.corrected_daily(wide.limit(0)).count() == 0


def _plain_distance(a, b) -> float:
    (lat, lon), (other_lat, other_lon) = [[math.radians(v) for v in p] for p in (a, b)]
    half = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return 2 * corrected.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(half)))


@pytest.mark.parametrize("reach", [300, 1000, 9000])
def test_places_count_their_surroundings_over_poles_and_date_line(spark, reach):
    draw = random.Random(5)
    spots = [(90.0, 0.0), (89.0, 170.0), (88.0, -20.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -180.0), (0.5, -179.0), (0.0, 0.0)]
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)] + [(draw.gauss(45, 4), draw.gauss(175, 8) % 180) for _ in range(90)]
    places = [(i, lat, lon, i * i) for i, (lat, lon) in enumerate(spots)]
    found = corrected.within_reach(spark.createDataFrame(places, "i long, latitude double, longitude double, cases long"), "cases", reach, 125)
    near = {i: [n for _, *other, n in places if _plain_distance(own, other) <= reach] for i, *own, _ in places}
    assert {r.i: (r.n_places, r.nearby) for r in found.collect()} == {i: (len(n), sum(n)) for i, n in near.items()}


def _plain_waves(counts: list[int]) -> list[tuple]:
    """The definition taken literally, looking back over all days each time."""
    recent = [sum(counts[max(0, i - 27) : i + 1]) for i in range(len(counts))]
    found, start, end = [], None, None
    for i, now in enumerate(recent):
        if start is None:
            if now > 0 and (end is None or (i > end and now >= 2 * min(recent[end : i + 1]))):
                start = i
        elif now <= max(recent[start : i + 1]) / 2:
            found.append((start, i, recent.index(max(recent[start : i + 1]), start), max(recent[start : i + 1])))
            start, end = None, i
    if start is not None:
        found.append((start, None, recent.index(max(recent[start:]), start), max(recent[start:])))
    return found


def test_waves_equal_their_definition(spark):
    draw = random.Random(3)
    series = {f"p{k}": [int(draw.random() < 0.5) * int(20 + 20 * math.sin(i / (9 + k))) ** 2 for i in range(300)] for k in range(12)}
    series |= {"one": [0] * 250 + [4] + [0] * 49, "none": [0] * 300, "open": [0] * 290 + [1] * 10}
    daily = [("province", name, START + datetime.timedelta(i), n) for name, counts in series.items() for i, n in enumerate(counts) if n]
    daily += [("country", "A", START, 3), ("country", "last", START + datetime.timedelta(299), 0), ("province", "late", DAY(2020, 10, 26), 1)]
    found = collections.defaultdict(list)
    for r in waves.waves(spark.createDataFrame(daily, "level string, name string, date date, count long")).orderBy("wave").collect():
        number = [None if date is None else (date - START).days for date in (r.start_date, r.end_date, r.peak_date)]
        found[r.name].append((*number, r.peak))
    assert {name: found[name] for name in series} == {name: _plain_waves(counts) for name, counts in series.items()}
    assert max(map(len, found.values())) > 2 and found["A"] == [(0, 28, 0, 3)] and found["late"] == [(299, None, 299, 1)]


def test_waves_of_real_tables_fit_together(spark, sf0001):
    found = waves.epidemic_waves(spark, sf0001).collect()
    assert {r.level for r in found} == {"country", "province"}
    by_place = collections.defaultdict(dict)
    for r in found:
        by_place[r.level, r.name][r.wave] = r
    for own in by_place.values():
        assert sorted(own) == list(range(1, len(own) + 1))
        assert all(own[i].end_date < own[i + 1].start_date for i in range(1, len(own)))
        assert all(r.start_date <= r.peak_date and r.peak > 0 for r in own.values())


def test_risk_counts_only_cases_still_followed(spark):
    followed = [("a", 2, True, 1), ("a", 1, False, 2), ("a", 5, False, 1), ("a", 5, True, 1), ("a", 9, False, 1), ("b", 3, False, 7), ("c", 0, True, 2)]
    found = outcomes.risk_by_day(spark.createDataFrame(followed, "age string, day long, died boolean, n long"))
    risk = {(r.age, r.day): (r.at_risk, r.deaths, round(r.risk, 9)) for r in found.collect()}
    assert risk == {("a", 2): (4, 1, 0.25), ("a", 5): (3, 1, 0.5), ("c", 0): (2, 2, 1.0)}


def test_frequent_combinations_are_released_whole_and_rare_ones_coarsened(spark):
    counted = [("P", "x", "m", 25_001), ("P", "x", None, 3), ("P", "y", "m", 1), ("P", "z", "m", 4), (None, "x", "f", 4)]
    combinations = spark.createDataFrame(counted, "province string, age string, sex string, n long")
    rounds = release.coarsened(combinations, ["province", "age", "sex"], 5)
    assert rows(rounds) == sorted([(1, "P", "x", "m", 25_001), (3, "P", None, None, 8), (None, None, None, None, 4)], key=str)
    released = release.repeated(rounds.filter("round IS NOT NULL")).groupBy("round", "province", "age", "sex").count()
    assert rows(released) == sorted([(1, "P", "x", "m", 25_001), (3, "P", None, None, 8)], key=str)


def test_released_and_withheld_cases_add_up(spark, sf0001):
    released = release.public_line_list(spark, sf0001).count()
    rounds = {r.round: r.n_cases for r in report_store(spark).read("public_line_list/rounds").collect()}
    cases = spark.read.parquet(f"{sf0001}/case_lines.parquet").select("case_id").distinct().count()
    assert sum(rounds.values()) == cases and released == cases - rounds.get(None, 0)


def test_names_are_suggested_by_words_then_initials_then_spelling(spark):
    known = ["South Korvana", "Korvana", "Upper Vell", "Abc", "Åland", "Mora", "Mara", None]
    asked = {
        "KORVANA, south": [("South Korvana", "words", None)], "U.V.": [("Upper Vell", "initials", None)], "Korvanna": [("Korvana", "spelling", 1)],
        "axc": [("Abc", "spelling", 1)], "åland ": [("Åland", "words", None)], "Mira": [("Mara", "spelling", 1), ("Mora", "spelling", 1)],
        "--": [(None, "none", None)], "": [(None, "none", None)], "Elsewhere": [(None, "none", None)],
    }
    names = spark.createDataFrame([("country", name) for name in asked] + [("province", "Korvanna")], "level string, raw_name string")
    found = collections.defaultdict(list)
    own = spark.createDataFrame([("country", name) for name in known], "level string, name string")
    for r in suggestions.suggested(names, own).collect():
        found[r.level, r.raw_name].append((r.suggestion, r.match, r.edits))
    expected = {("country", name): sorted(own, key=str) for name, own in asked.items()} | {("province", "Korvanna"): [(None, "none", None)]}
    assert {name: sorted(own, key=str) for name, own in found.items()} == expected
