"""Ten-year age bands from free-text ages, as one native expression.

Rules, first match wins:

1. NULL or exactly ``Not Reported`` -> ``N/A``.
2. Text equal to a band label -> itself.
3. No ASCII digit -> ``N/A``.
4. ``n`` is the first run of digits; ``n < 20`` -> ``<20``.
5. Text starting with ``<`` -> the band below the one holding ``n``
   (``<50`` -> ``40-49``, ``<25`` -> ``<20``).
6. Otherwise the band holding ``n`` (``61`` -> ``60-69``, ``45-65`` -> ``40-49``).

A result past the last band is ``N/A``. Matching is exact: no trimming or case
folding, so `` 50-59`` is banded by its digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

# Band labels in the order the bands run: the open lower band, then ten-year
# bands from 20-29 up to 110-119.
BAND_LABELS = ["<20"] + [f"{d}0-{d}9" for d in range(2, 12)]


def _band_of_decade(decade: Column) -> Column:
    """Label of the band whose lower bound is ``decade * 10``."""
    return (
        F.when(decade < 2, F.lit("<20"))
        .when(decade <= 11, F.concat(decade.cast("string"), F.lit("0-"), decade.cast("string"), F.lit("9")))
        .otherwise(F.lit(NOT_AVAILABLE))
    )


def age_band(c: Column | str) -> Column:
    """Map free-text age to its band label or ``N/A``; never raises."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    # Leading zeros do not change the number; more than three significant
    # digits is at least 1000, which lands past the last band either way.
    significant = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    n = F.when(F.length(significant) <= 3, significant.cast("int"))
    decade = F.floor(n / 10).cast("int")
    return (
        F.when(c.isNull() | (c == F.lit("Not Reported")), F.lit(NOT_AVAILABLE))
        .when(c.isin(*BAND_LABELS), c)
        .when(F.length(digits) == 0, F.lit(NOT_AVAILABLE))
        .when(n.isNull(), F.lit(NOT_AVAILABLE))
        .when(n < 20, F.lit("<20"))
        .when(c.startswith("<"), _band_of_decade(decade - 1))
        .otherwise(_band_of_decade(decade))
    )
