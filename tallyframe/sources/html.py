"""HTML tables as rows of cells.

A fetched page is one row holding its HTML. Cell extraction is the only step
that needs Python on the executors: pages are filtered natively to those that
contain a ``<table`` tag, then each partition walks its pages with the
standard library's ``html.parser`` inside ``mapInPandas`` (Arrow batches) and
emits one row per grid position, with row and column spans expanded.
Everything after that (picking a table, a row, a column) is ordinary
DataFrame work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The walker below runs in Python workers; ship this module's code with the
# task so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("table_id", T.StringType()),
        T.StructField("table_class", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("is_header", T.BooleanType()),
        T.StructField("text", T.StringType()),
    ]
)

# By the HTML standard a cell covers 1,000 columns at most, whatever its attribute says.
_MAX_COLSPAN = 1000
# Rows are bounded by the table's own.
_MAX_ROWSPAN = sys.maxsize


def _span(value: str | None, limit: int, zero_means_rest: bool) -> int:
    try:
        n = int((value or "1").strip())
    except ValueError:
        return 1
    if n == 0 and zero_means_rest:
        return limit
    return min(max(n, 1), limit)


class _TableCollector(HTMLParser):
    """Collects tables as lists of rows of ``[is_header, text parts, rowspan, colspan]``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []
        self._table: dict | None = None
        self._row: list | None = None
        self._cell: list | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            a = dict(attrs)
            self._table = {"id": a.get("id"), "class": a.get("class"), "rows": []}
            self.tables.append(self._table)
            self._row = self._cell = None
        elif self._table is None:
            return
        elif tag == "tr":
            self._row = []
            self._table["rows"].append(self._row)
            self._cell = None
        elif tag in ("td", "th"):
            if self._row is None:
                self._row = []
                self._table["rows"].append(self._row)
            a = dict(attrs)
            self._cell = [
                tag == "th",
                [],
                _span(a.get("rowspan"), _MAX_ROWSPAN, True),
                _span(a.get("colspan"), _MAX_COLSPAN, False),
            ]
            self._row.append(self._cell)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("td", "th"):
            self._cell = None
        elif tag == "tr":
            self._row = self._cell = None
        elif tag == "table":
            self._table = self._row = self._cell = None

    def handle_data(self, data: str) -> None:
        if self._cell is not None:
            self._cell[1].append(data)


def _grid(rows: list[list]) -> Iterator[tuple[int, int, bool, str]]:
    """Expand spans: yield ``(row_idx, col_idx, is_header, text)`` per covered position."""
    n_rows = len(rows)
    carried: dict[int, dict[int, tuple[bool, str]]] = {}
    for r, cells in enumerate(rows):
        taken = carried.pop(r, {})
        c = 0
        for is_header, parts, rowspan, colspan in cells:
            while c in taken:
                c += 1
            value = (is_header, "".join(parts).strip())
            for dr in range(min(rowspan, n_rows - r)):
                target = taken if dr == 0 else carried.setdefault(r + dr, {})
                for dc in range(colspan):
                    target[c + dc] = value
            c += colspan
        for col in sorted(taken):
            is_header, text = taken[col]
            yield r, col, is_header, text


def page_cells(page_id: int, html: str) -> Iterator[tuple]:
    """All table cells of one page, tables and rows in document order."""
    collector = _TableCollector()
    collector.feed(html)
    collector.close()
    for t, table in enumerate(collector.tables):
        for r, c, is_header, text in _grid(table["rows"]):
            yield (page_id, t, table["id"], table["class"], r, c, is_header, text)


def _cells_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in CELL_SCHEMA.fields]
    for pdf in batches:
        out: list[tuple] = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            out.extend(page_cells(int(page_id), html))
            if len(out) >= 50_000:
                yield pd.DataFrame(out, columns=columns).astype({"table_idx": "int32", "row_idx": "int32", "col_idx": "int32"})
                out = []
        if out:
            yield pd.DataFrame(out, columns=columns).astype({"table_idx": "int32", "row_idx": "int32", "col_idx": "int32"})


def table_cells(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """Every cell of every table of every page: ``CELL_SCHEMA`` rows.

    Pages without a ``<table`` tag are dropped natively before any Python runs.
    """
    candidates = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(html).alias("html")).filter(
        F.col("html").rlike("(?i)<table")
    )
    return candidates.mapInPandas(_cells_of_batches, CELL_SCHEMA)


def table_rows(cells: DataFrame, attribute: str | None = None, value: str | None = None) -> DataFrame:
    """One row per table row: ``page_id``, ``table_idx``, ``row_idx``, its cell
    texts in column order (``cells``) and whether any cell is a data cell.

    With ``attribute`` (``table_id`` or ``table_class``) and ``value``, only
    the first table per page whose attribute equals ``value`` exactly is kept.
    The cells are grouped in one aggregate so the page is parsed once.
    """
    if attribute is not None:
        cells = cells.filter(F.col(attribute) == F.lit(value))
    rows = cells.groupBy("page_id", "table_idx", "row_idx").agg(
        F.sort_array(F.collect_list(F.struct("col_idx", "text"))).alias("_cells"),
        F.max((~F.col("is_header")).cast("int")).alias("_has_data"),
    )
    rows = rows.select(
        "page_id", "table_idx", "row_idx", F.col("_cells.text").alias("cells"), (F.col("_has_data") == 1).alias("has_data")
    )
    if attribute is not None:
        first = F.min("table_idx").over(Window.partitionBy("page_id"))
        rows = rows.withColumn("_first", first).filter(F.col("table_idx") == F.col("_first")).drop("_first")
    return rows
