"""Whole-value name aliasing.

Feeds spell some entities differently from the population sources. Aliases
replace a whole value exactly (case and spaces count); other values pass
through unchanged. The map is a literal in the plan, so the lookup runs
inside whole-stage codegen with no join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province abbreviations used by the line lists, mapped to the names used by
# the province population page.
PROVINCE_ALIASES: dict[str, str] = {
    "NT": "North Tessary",
    "UV": "Upper Vell",
    "FI": "Fenwick Isles",
    "ST": "Saltmarsh Territories",
}

# Country spellings of the wide world feeds, mapped to the names used by the
# country population page.
COUNTRY_ALIASES: dict[str, str] = {
    "Korvana, South": "South Korvana",
    "Talvoria*": "Talvoria",
    "Mirevia (East)": "East Mirevia",
    "Duskar Rep.": "Duskar Republic",
    "Cabo Lindar": "Cape Lindar",
    "Arvenia, Union of": "Union of Arvenia",
}


def canonical_name(c: Column | str, aliases: Mapping[str, str]) -> Column:
    """Replace whole values found in ``aliases``; keep all others (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    if not aliases:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)
