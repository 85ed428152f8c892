"""Column functions on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import (
    age_band,
    canonical_name,
    epoch_millis,
    mdy_date,
    parse_cumulative,
    parse_grouped_number,
    per_million,
    strict_dmy_date,
    strip_footnotes,
    utc_date,
    week_start,
)

AGE_CASES = [
    (None, "N/A"),
    ("Not Reported", "N/A"),
    ("<20", "<20"),
    ("<1", "<20"),
    ("<18", "<20"),
    ("2", "<20"),
    ("10-19", "<20"),
    ("<25", "<20"),
    ("20", "20-29"),
    ("20-29", "20-29"),
    ("<30", "20-29"),
    ("24 months", "20-29"),
    ("45-65", "40-49"),
    ("<50", "40-49"),
    ("40 - 49", "40-49"),
    (" 50-59", "50-59"),
    ("61", "60-69"),
    (">90", "90-99"),
    ("90+", "90-99"),
    ("100-109", "100-109"),
    ("119", "110-119"),
    ("<120", "110-119"),
    ("<129", "110-119"),
    ("unknown", "N/A"),
    ("120", "N/A"),
    ("<130", "N/A"),
    ("not reported", "N/A"),
    ("0000000000000000000000007", "<20"),
    ("99999999999999999999999", "N/A"),
    ("", "N/A"),
]


def _one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


def test_age_bands(spark):
    df = spark.createDataFrame(AGE_CASES, "age string, expected string")
    got = df.select("age", "expected", age_band("age").alias("band")).collect()
    wrong = [(r["age"], r["expected"], r["band"]) for r in got if r["band"] != r["expected"]]
    assert not wrong


@pytest.mark.parametrize(
    "text, expected",
    [
        ("19-03-2020", datetime.date(2020, 3, 19)),
        ("29-02-2020", datetime.date(2020, 2, 29)),
        ("29-02-2021", None),
        ("31-02-2020", None),
        ("00-00-0000", None),
        ("12-13-2020", None),
        (" 03-05-2020", None),
        ("03-05-2020 ", None),
        ("03-05-2020\n", None),
        ("2020-04-05", None),
        ("5/4/2020", None),
        ("3-5-2020", None),
        ("NA", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_dmy_date(spark, text, expected):
    assert _one(spark, text, strict_dmy_date) == expected


def test_mdy_date_crosses_the_century(spark):
    assert _one(spark, "1/22/20", mdy_date) == datetime.date(2020, 1, 22)
    assert _one(spark, "12/31/98", mdy_date) == datetime.date(1998, 12, 31)
    assert _one(spark, "01/05/68", mdy_date) == datetime.date(2068, 1, 5)
    assert _one(spark, "13/05/20", mdy_date) is None


@pytest.mark.parametrize(
    "text, expected",
    [("Aland[a]", "Aland"), ("A[a] B[b]", "A"), ("A[]", "A[]"), ("Talvoria [note 1]", "Talvoria"), ("\tX ", "X")],
)
def test_strip_footnotes(spark, text, expected):
    assert _one(spark, text, strip_footnotes) == expected


@pytest.mark.parametrize(
    "text, expected", [("1,234,567", 1234567), ("12", 12), ("—", None), ("1.5", None), ("", None), (None, None)]
)
def test_grouped_number(spark, text, expected):
    assert _one(spark, text, parse_grouped_number) == expected


@pytest.mark.parametrize(
    "text, expected", [("938*", 938), ("12", 12), ("NA", None), ("", None), ("5**", None), ("*", None), ("0*", 0)]
)
def test_cumulative_values(spark, text, expected):
    assert _one(spark, text, parse_cumulative) == expected


def test_epoch_millis_and_week_start(spark):
    assert _one(spark, datetime.date(2020, 3, 19), epoch_millis, "date") == 1584576000000
    # 2020-03-19 was a Thursday; 2020-03-16 a Monday; a Monday maps to itself.
    assert _one(spark, datetime.date(2020, 3, 19), week_start, "date") == datetime.date(2020, 3, 16)
    assert _one(spark, datetime.date(2020, 3, 16), week_start, "date") == datetime.date(2020, 3, 16)
    assert _one(spark, datetime.date(2020, 3, 22), week_start, "date") == datetime.date(2020, 3, 16)


def test_utc_date_ignores_session_time_zone(spark):
    ts = datetime.datetime(2020, 3, 19, 23, 30, tzinfo=datetime.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert _one(spark, ts, utc_date, "timestamp") == datetime.date(2020, 3, 19)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_aliases_are_whole_values(spark):
    def fn(c):
        return canonical_name(c, {"NT": "North Tessary", "Talvoria*": "Talvoria"})

    assert _one(spark, "NT", fn) == "North Tessary"
    assert _one(spark, "NT ", fn) == "NT "
    assert _one(spark, "nt", fn) == "nt"
    assert _one(spark, "Talvoria*", fn) == "Talvoria"
    assert _one(spark, "Talvoriaa", fn) == "Talvoriaa"
    assert _one(spark, None, fn) is None


def test_per_million_is_null_without_population(spark):
    df = spark.createDataFrame([(2, 4413146), (2, 0), (2, None)], "v long, p long")
    got = [r[0] for r in df.select(per_million("v", "p")).collect()]
    assert got[0] == pytest.approx(0.4531914421, rel=1e-9)
    assert got[1:] == [None, None]
