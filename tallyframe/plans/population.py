"""Population tables built from fetched HTML pages.

A page is chosen by URL (its latest fetch), a table by an attribute, and
columns by position after spans are expanded. The result is a two-column
dimension, one row per entity, small enough to broadcast (it is bounded by
one page), shared by every series that needs rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import parse_grouped_number, strip_footnotes
from tallyframe.operators.population import append_rows, latest_population, subtract_population
from tallyframe.session import shared_dir
from tallyframe.sources.html import table_cells, table_rows
from tallyframe.sources.tables import Tables

COUNTRY_PAGE_URL = "https://wiki.example/List_of_countries_by_population"
PROVINCE_PAGE_URL = "https://wiki.example/Population_by_province"

# Entities the country page does not list, with their populations; the last
# is a territory also counted inside its parent on the page.
EXTRA_COUNTRIES: list[tuple[str, int]] = [
    ("MV Coral Lantern", 2811),
    ("SS Northwind", 1467),
    ("Sundar Strip", 3902115),
    ("Kelsia", 1644302),
]
# (parent, carved-out territory): the territory's population is taken out of
# the parent's.
CARVED_OUT: list[tuple[str, str]] = [("Drovania", "Kelsia")]


def latest_page(pages: DataFrame, url: str) -> DataFrame:
    """The latest fetch of ``url`` (one row: ``page_id``, ``html``)."""
    chosen = pages.filter(F.col("url") == F.lit(url))
    latest = chosen.groupBy("url").agg(
        F.max_by(F.struct("page_id", "html"), F.struct("fetched_at", "page_id")).alias("p")
    )
    return latest.select("p.page_id", "p.html")


def cell_at(position: int) -> F.Column:
    """The text at a 1-based position of a row (negative counts from the end)."""
    return F.try_element_at(F.col("cells"), F.lit(position))


def require_entity(pops: DataFrame, key: str, name: str) -> None:
    """Fail when ``name`` has no row in the population table."""
    if pops.filter(F.col(key) == F.lit(name)).limit(1).count() == 0:
        raise ValueError(f"population table has no row for {name!r}")


def build_country_population(
    spark: SparkSession,
    pages: DataFrame,
    url: str = COUNTRY_PAGE_URL,
    extra: Sequence[tuple[str, int]] = EXTRA_COUNTRIES,
    carved_out: Sequence[tuple[str, str]] = CARVED_OUT,
) -> DataFrame:
    """Countries and populations from the table with ``id="main"``: first
    column (footnotes removed) and fifth column (thousands separators removed),
    header-only rows skipped, ``extra`` rows appended and each carved-out
    territory's population subtracted from its parent."""
    rows = table_rows(table_cells(latest_page(pages, url)), "table_id", "main").filter("has_data")
    pops = rows.select(
        strip_footnotes(cell_at(1)).alias("country"),
        parse_grouped_number(cell_at(5)).alias("population"),
    )
    pops = append_rows(spark, pops, "country", extra)
    amounts = dict(extra)
    for parent, child in carved_out:
        pops = subtract_population(pops, "country", parent, amounts[child])
    # Materialise the small table once in the shared folder: the presence
    # check and every series that joins it then read it without parsing the
    # page again.
    shared_dir(spark)
    pops = pops.checkpoint(eager=True)
    for parent, _ in carved_out:
        require_entity(pops, "country", parent)
    return pops


def build_province_population(pages: DataFrame, url: str = PROVINCE_PAGE_URL) -> DataFrame:
    """Provinces and populations from the first table whose class is exactly
    ``wikitable sortable``: second column and third column from the end."""
    rows = table_rows(table_cells(latest_page(pages, url)), "table_class", "wikitable sortable").filter("has_data")
    return rows.select(
        cell_at(2).alias("province"),
        parse_grouped_number(cell_at(-3)).alias("population"),
    )


def region_population(regions: DataFrame) -> DataFrame:
    """Health-region populations keyed by region name (latest update wins)."""
    return latest_population(regions, "hr_name", tiebreak="hr_id").withColumnRenamed("hr_name", "health_region")


def country_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country population table from the fetched population pages."""
    return build_country_population(spark, Tables(spark, base_dir).population_pages)


def province_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """The province population table from the fetched province page."""
    return build_province_population(Tables(spark, base_dir).population_pages)


def html_table_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table cell of every fetched page, spans expanded. A cell covers 1,000
    columns at most, as the HTML standard has it, and rows to the table's end."""
    cells = table_cells(Tables(spark, base_dir).population_pages)
    return cells.select("page_id", "table_idx", "row_idx", "col_idx", "is_header", "text")


def population_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed health-region populations per province next to the province
    page's figure, with the share the regions cover."""
    t = Tables(spark, base_dir)
    regions = t.health_regions.groupBy("province").agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.coalesce(F.sum("population"), F.lit(0)).cast("long").alias("hr_population"),
        F.count(F.when(F.col("population").isNull() | (F.col("population") == 0), 1)).alias("n_missing"),
    )
    page = build_province_population(t.population_pages).withColumnRenamed("population", "page_population")
    joined = regions.join(page, on="province", how="left")
    return joined.select(
        "province",
        "n_regions",
        "hr_population",
        "n_missing",
        "page_population",
        F.try_divide(F.col("hr_population").cast("double"), F.col("page_population").cast("double")).alias("coverage"),
    )
