"""Date parsing and formatting as native Column expressions.

All parsers are strict where the feeds are strict and never raise: text that
is not a real calendar date in the expected layout becomes NULL, so a bad row
is set aside by a filter instead of failing a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds in one day; used to take UTC calendar dates of timestamps
# without depending on the session time zone.
_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_dmy_date(c: Column | str) -> Column:
    """Parse ``dd-MM-yyyy`` exactly: two digits, hyphen, two digits, hyphen,
    four digits and nothing else, naming a real calendar date; else NULL."""
    c = _col(c)
    shaped = (F.length(c) == 10) & c.rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z")
    return F.when(shaped, F.try_to_date(c, "dd-MM-yyyy"))


def mdy_date(c: Column | str) -> Column:
    """Parse ``M/d/yy`` (padding optional). Two-digit years 69-99 mean 19xx,
    as in the C library convention; 00-68 mean 20xx. NULL when not a date."""
    c = _col(c)
    d = F.try_to_date(c, "M/d/yy")
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


def day_column_date(name: str) -> str | None:
    """The ISO date named by a wide-table day column, ``d_yyyy_MM_dd`` or ``M/d/yy``, or None.

    This works on column names (schema metadata) on the driver, never on data.
    """
    import datetime
    import re

    if m := re.fullmatch(r"d_([0-9]{4})_([0-9]{2})_([0-9]{2})", name):
        year, month, day = map(int, m.groups())
    elif m := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", name):
        month, day, year = map(int, m.groups())
        year += 1900 if year >= 69 else 2000
    else:
        return None
    try:
        return datetime.date(year, month, day).isoformat()
    except ValueError:
        return None


def iso_date_str(c: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def epoch_millis(c: Column | str) -> Column:
    """A date as milliseconds since 1970-01-01 at UTC midnight (bigint)."""
    return F.unix_date(_col(c)).cast("long") * F.lit(_MILLIS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date."""
    c = _col(c)
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7
    return F.date_sub(c, ((F.dayofweek(c) + 5) % 7).cast("int"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` as bigint."""
    return F.datediff(_col(later), _col(earlier)).cast("long")
