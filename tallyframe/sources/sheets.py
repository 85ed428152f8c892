"""Spreadsheet exports staged as a grid table.

The grid holds one row per sheet row: ``sheet``, ``row_idx`` and the row's
cell texts as an array. Rows 0-2 of a sheet are a preamble, row 3 the header
and the rest data. Only header rows are collected to the driver (they are the
schema); data rows become columns with ``get``, which is NULL past the end of
a short row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_ROW = 3
SKIPPED_SHEETS = ("Codebook", "Contributors")


def column_names(header: Sequence[str | None]) -> list[str]:
    """Header texts as usable column names: a blank name becomes ``_c<i>``
    and a repeated name gets its position appended."""
    names: list[str] = []
    seen: set[str] = set()
    for i, raw in enumerate(header):
        name = raw if raw not in (None, "") else f"_c{i}"
        if name in seen:
            name = f"{name}_{i}"
        while name in seen or (name != raw and name in header):
            name += "_"
        seen.add(name)
        names.append(name)
    return names


def headers(grid: DataFrame, header_row: int = HEADER_ROW) -> dict[str, list[str]]:
    """Header cells of every sheet that has a header row (one small collect)."""
    rows = grid.filter(F.col("row_idx") == header_row).select("sheet", "cells").collect()
    return {r["sheet"]: list(r["cells"]) for r in rows}


def sheet_names(grid: DataFrame, skip: Sequence[str] = SKIPPED_SHEETS) -> list[str]:
    """Distinct sheet names, minus ``skip``, in name order."""
    rows = grid.filter(~F.col("sheet").isin(*skip)).select("sheet").distinct().collect()
    return sorted(r["sheet"] for r in rows)


def grid_to_table(grid: DataFrame, sheet: str, header: Sequence[str], header_row: int = HEADER_ROW) -> DataFrame:
    """Data rows of ``sheet`` as a table with one string column per header cell.

    Cell ``i`` goes to column ``i``; cells past a row's end are NULL and cells
    past the header are dropped. Values are kept exactly as written.
    """
    names = column_names(header)
    rows = grid.filter((F.col("sheet") == sheet) & (F.col("row_idx") > header_row))
    return rows.select(*[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(names)])
