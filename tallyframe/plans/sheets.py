"""Jobs over the spreadsheet export staged as a grid of cell arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import new_run_id, output_dir
from tallyframe.sources.files import CSV_OPTIONS
from tallyframe.sources.sheets import HEADER_ROW, SKIPPED_SHEETS, grid_to_table, headers, sheet_names
from tallyframe.sources.store import DatasetStore, Outcome, attempt, record_outcomes
from tallyframe.sources.tables import Tables

CASES_SHEET = "Cases"


def sheet_to_table(spark: SparkSession, base_dir: str, sheet: str = CASES_SHEET) -> DataFrame:
    """One sheet as a table of strings: the header row gives the column names,
    short rows are padded with NULL, values are kept as written."""
    grid = Tables(spark, base_dir).sheet_grid
    header = headers(grid.filter(F.col("sheet") == sheet)).get(sheet)
    if header is None:
        raise ValueError(f"sheet {sheet!r} has no header row")
    return grid_to_table(grid, sheet, header)


def sheet_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet: rows, header presence and width, blank header names, data
    rows, rows shorter than the header and the widest data row."""
    grid = Tables(spark, base_dir).sheet_grid
    is_header = F.col("row_idx") == HEADER_ROW
    is_data = F.col("row_idx") > HEADER_ROW
    width = F.size("cells")
    # Rows are counted by width before they meet by sheet, so no cells are moved and a
    # sheet of any length is a few rows by then.
    widths = grid.groupBy("sheet", width.alias("width")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(is_header).alias("has_header"),
        F.max(F.when(is_header, width)).alias("header_width"),
        F.max(F.when(is_header, F.size(F.filter("cells", lambda c: c == F.lit(""))))).alias("n_blank_header_names"),
        F.count(F.when(is_data, 1)).alias("n_data_rows"),
    )
    rows = widths.withColumn("header_width", F.max("header_width").over(Window.partitionBy("sheet")))
    short = F.when(F.col("width") < F.col("header_width"), F.col("n_data_rows")).otherwise(0)
    stats = rows.groupBy("sheet").agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("has_header").alias("has_header"),
        F.max("header_width").alias("header_width"),
        F.max("n_blank_header_names").alias("n_blank_header_names"),
        F.sum("n_data_rows").alias("n_data_rows"),
        F.sum(short).alias("_short"),
        F.max(F.when(F.col("n_data_rows") > 0, F.col("width"))).alias("max_width"),
    )
    return stats.select(
        "sheet",
        "n_rows",
        "has_header",
        F.col("header_width").cast("int").alias("header_width"),
        F.col("n_blank_header_names").cast("int").alias("n_blank_header_names"),
        "n_data_rows",
        F.when(F.col("has_header"), F.col("_short")).alias("n_short_rows"),
        F.col("max_width").cast("int").alias("max_width"),
    )


def stage_sheets(
    spark: SparkSession, grid: DataFrame, store: DatasetStore, run_id: str, names: Sequence[str] | None = None
) -> list[Outcome]:
    """Write each sheet of ``names``, or all except the skipped ones, as its own
    CSV table with the header's column names, and make it current. A sheet without
    a header row, or whose write fails, is reported and the others go on."""
    names = sheet_names(grid, SKIPPED_SHEETS) if names is None else names
    found = headers(grid)
    # Data rows of every sheet in one aggregate; equal to the rows written.
    counts = {
        r["sheet"]: r["n"]
        for r in grid.filter(F.col("row_idx") > HEADER_ROW).groupBy("sheet").agg(F.count(F.lit(1)).alias("n")).collect()
    }

    def stage(sheet: str) -> int:
        if sheet not in found:
            raise ValueError("no header row")
        path = store.write(f"sheets/{sheet}", grid_to_table(grid, sheet, found[sheet]), "csv", run_id, **CSV_OPTIONS)
        n = int(counts.get(sheet, 0))
        store.commit(f"sheets/{sheet}", run_id, path, "csv", n)
        return n

    outcomes = [attempt(sheet, lambda: stage(sheet)) for sheet in names]
    record_outcomes(store, run_id, outcomes)
    return outcomes


def refresh_sheet_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every sheet as its own table; one row per sheet with its outcome."""
    store = DatasetStore(spark, f"{output_dir(spark)}/staged")
    results = stage_sheets(spark, Tables(spark, base_dir).sheet_grid, store, new_run_id())
    return spark.createDataFrame([r[:3] for r in results], "sheet string, ok boolean, n_rows bigint")
