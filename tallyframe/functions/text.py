"""Text cleaning and number parsing as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes
    ASCII spaces; this also removes tabs, newlines and no-break spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def strip_footnotes(c: Column | str) -> Column:
    """Delete everything from the first ``[`` to the last ``]`` when at least one
    character lies between them, then trim Unicode white space.

    ``Aland[a]`` -> ``Aland``; ``A[a] B[b]`` -> ``A``; ``A[]`` is unchanged.
    """
    return unicode_trim(F.regexp_replace(_col(c), r"(?s)\[.+\]", ""))


def parse_integer(c: Column | str) -> Column:
    """Optional sign and ASCII digits as bigint; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("long"))


def parse_grouped_number(c: Column | str) -> Column:
    """Read ``1,234,567`` as a bigint: commas removed, then an integer or NULL."""
    return parse_integer(F.regexp_replace(_col(c), ",", ""))


def parse_cumulative(c: Column | str) -> Column:
    """A cumulative count as staged by the feeds: digits, optionally ending in a
    single ``*`` that marks a downward revision. ``NA``, empty or any other
    text is NULL."""
    c = _col(c)
    unstarred = F.when(c.endswith("*"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    return parse_integer(unstarred)


def is_revised(c: Column | str) -> Column:
    """True exactly when a cumulative value ends with ``*`` (NULL stays NULL)."""
    return _col(c).endswith("*")
