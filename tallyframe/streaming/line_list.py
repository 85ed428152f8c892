"""Continuous jobs over the arriving case line list.

* ``stream_case_counts``: daily counts per province and report day, a
  stateful aggregate without a watermark, so a row however late still lands
  in its own report day. State holds one count per province and day.
* ``stream_case_upsert``: the latest version of each case over all
  micro-batches so far.
* ``stream_late_arrivals``: rows per load day and province, with late rows
  and rows with unusable dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import days_between, strict_dmy_date, utc_date
from tallyframe.functions.names import PROVINCE_ALIASES, canonical_name
from tallyframe.operators.latest import latest_rows
from tallyframe.plans.curation import CASE_COLUMNS
from tallyframe.plans.line_lists import CASE_DATE, placed
from tallyframe.session import kept_dir
from tallyframe.streaming.sinks import latest_batch, maintain, table_stream

LATE_AFTER_DAYS = 7


def case_counts_stream(lines: DataFrame) -> DataFrame:
    """Running daily counts per province and report day (update mode)."""
    return placed(lines, CASE_DATE).groupBy("province", "date").agg(F.count(F.lit(1)).alias("count"))


def maintain_case_counts(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Run the count stream into its sink under ``root`` until the staged rows are
    processed; returns the latest count of each province and date."""
    return latest_batch(maintain(spark, case_counts_stream(lines), root, "update"), ["province", "date"])


def stream_case_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily case counts per province kept current from the arriving line list."""
    root = kept_dir(spark, "stream_case_counts", base_dir)
    return maintain_case_counts(spark, table_stream(spark, base_dir, "case_lines"), root)


def maintain_case_upsert(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Add each micro-batch of case rows to the sink under ``root``; returns the latest
    version of each case."""
    return latest_rows(maintain(spark, lines.select(*CASE_COLUMNS), root).select(*CASE_COLUMNS), ["case_id"], ["loaded_at"])


def stream_case_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated latest-version case list kept current from the arriving rows."""
    root = kept_dir(spark, "stream_case_upsert", base_dir)
    return maintain_case_upsert(spark, table_stream(spark, base_dir, "case_lines"), root)


def late_arrivals_stream(lines: DataFrame) -> DataFrame:
    """Rows, late rows and rows with unusable dates per load day and province."""
    date = strict_dmy_date(CASE_DATE)
    load_day = utc_date("loaded_at")
    rows = lines.select(
        load_day.alias("load_day"),
        canonical_name("province", PROVINCE_ALIASES).alias("province"),
        date.alias("date"),
    )
    late = F.col("date").isNotNull() & (days_between("load_day", "date") > LATE_AFTER_DAYS)
    return rows.groupBy("load_day", "province").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("n_bad_date"),
    )


def maintain_late_arrivals(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    return latest_batch(maintain(spark, late_arrivals_stream(lines), root, "update"), ["load_day", "province"])


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day and province: arriving rows, late rows and unusable dates."""
    root = kept_dir(spark, "stream_late_arrivals", base_dir)
    return maintain_late_arrivals(spark, table_stream(spark, base_dir, "case_lines"), root)
