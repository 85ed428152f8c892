"""Scalar Column functions: dates, age bands, names, text and rates."""

from tallyframe.functions.bands import BAND_LABELS, NOT_AVAILABLE, age_band
from tallyframe.functions.dates import (
    day_column_date,
    days_between,
    epoch_millis,
    iso_date_str,
    mdy_date,
    strict_dmy_date,
    utc_date,
    week_start,
)
from tallyframe.functions.names import COUNTRY_ALIASES, PROVINCE_ALIASES, canonical_name
from tallyframe.functions.rates import per_million, ratio
from tallyframe.functions.text import (
    is_revised,
    parse_cumulative,
    parse_grouped_number,
    parse_integer,
    strip_footnotes,
    unicode_trim,
)

__all__ = [
    "BAND_LABELS",
    "COUNTRY_ALIASES",
    "NOT_AVAILABLE",
    "PROVINCE_ALIASES",
    "age_band",
    "canonical_name",
    "day_column_date",
    "days_between",
    "epoch_millis",
    "is_revised",
    "iso_date_str",
    "mdy_date",
    "parse_cumulative",
    "parse_grouped_number",
    "parse_integer",
    "per_million",
    "ratio",
    "strict_dmy_date",
    "strip_footnotes",
    "unicode_trim",
    "utc_date",
    "week_start",
]
