"""Curated line lists: exact de-duplication, latest versions and upserts.

A line-list row is a version of a case (or death): a case number can arrive
again as an exact copy or as a revision with a later ``loaded_at``. The
curated list has one row per number, its latest version, over a table that
keeps the rows of each load from run to run (``LoadTable``).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import days_between, strict_dmy_date
from tallyframe.functions.names import PROVINCE_ALIASES, canonical_name
from tallyframe.operators.latest import distinct_rows, latest_per_key, latest_rows
from tallyframe.plans.line_lists import CASE_DATE, DEATH_DATE, PROVINCE_SERIES_COLUMNS, placed, province_series, province_series_from_counts
from tallyframe.plans.population import build_province_population
from tallyframe.plans.reported import staged
from tallyframe.session import kept_dir
from tallyframe.sources.store import LoadTable
from tallyframe.sources.tables import Tables, table_path

CASE_COLUMNS = [
    "case_id",
    "date_report",
    "province",
    "health_region",
    "age",
    "sex",
    "travel_yn",
    "travel_history_country",
    "locally_acquired",
    "case_source",
    "additional_info",
    "loaded_at",
]
DEATH_COLUMNS = [
    "death_id",
    "case_id",
    "date_death_report",
    "province",
    "health_region",
    "age",
    "sex",
    "death_source",
    "loaded_at",
]


def latest_versions(lines: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: its row with the greatest ``loaded_at``.

    ``columns`` names the columns the caller keeps (``loaded_at`` is added).
    Projecting before the aggregate matters: the winning version travels
    whole through the shuffle, and the optimizer cannot drop fields from it
    afterwards, so unused wide text columns would be read and moved.
    """
    if columns is not None:
        keep = [key] + [c for c in columns if c not in (key, "loaded_at")] + ["loaded_at"]
        lines = lines.select(*keep)
    return latest_per_key(lines, [key], ["loaded_at"])


def _file() -> Column:
    """The load that a row belongs to: a hash of its file's name, size and time."""
    known = F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    return F.hex(F.xxhash64(known))


def _files(lines: DataFrame) -> set[str]:
    return {row[0] for row in lines.select(_file()).distinct().collect()}


def refresh(table: LoadTable, lines: DataFrame) -> int:
    """Add the files of ``lines`` that the table hasn't got yet and return their number.
    They may arrive in any order, and a run after a stop takes up what is missing. Rows
    are copied where they are read, without a shuffle."""
    new = sorted(_files(lines) - table.loads())
    if new:
        table.write(lines.filter(_file().isin(new)).withColumn("load", _file()))
    return len(new)


def case_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case line list without exact repeated rows (revisions stay)."""
    return distinct_rows(Tables(spark, base_dir).case_lines.select(*CASE_COLUMNS), ["case_id", "loaded_at"])


def _upsert(spark: SparkSession, base_dir: str, name: str, key: str, columns: list[str]) -> DataFrame:
    path = table_path(base_dir, name)
    lines = spark.read.parquet(path)
    table = LoadTable(spark, kept_dir(spark, f"loads_of_{name}", path), lines.select(*columns).schema)
    refresh(table, lines)
    return latest_rows(table.read().select(*columns), [key], ["loaded_at"])


def case_line_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated case list: the latest version of every case, merged into a
    kept table keyed by case number."""
    return _upsert(spark, base_dir, "case_lines", "case_id", CASE_COLUMNS)


def death_line_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated death list: the latest version of every death record."""
    return _upsert(spark, base_dir, "death_lines", "death_id", DEATH_COLUMNS)


def curated_province_cases_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The province case series counting each case once, in its latest version."""
    t = Tables(spark, base_dir)
    latest = latest_versions(t.case_lines, "case_id", [CASE_DATE, "province"])
    return province_series(placed(latest, CASE_DATE), build_province_population(t.population_pages)).series


def case_death_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each death tied to its case, with days from case report to death report."""
    t = Tables(spark, base_dir)
    deaths = latest_versions(t.death_lines, "death_id", ["case_id", DEATH_DATE, "province"]).select(
        "death_id",
        "case_id",
        strict_dmy_date(DEATH_DATE).alias("death_date"),
        canonical_name("province", PROVINCE_ALIASES).alias("death_province"),
    )
    cases = latest_versions(t.case_lines, "case_id", [CASE_DATE, "province"]).select(
        "case_id",
        strict_dmy_date(CASE_DATE).alias("case_date"),
        canonical_name("province", PROVINCE_ALIASES).alias("case_province"),
    )
    linked = deaths.join(cases, on="case_id", how="inner")
    return linked.select(
        "death_id",
        "case_id",
        "case_date",
        "death_date",
        days_between("death_date", "case_date").alias("days_to_death"),
        (F.col("case_province") == F.col("death_province")).alias("same_province"),
    )


def unlinked_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Death records with no case number, or one that no case row carries."""
    t = Tables(spark, base_dir)
    deaths = latest_versions(t.death_lines, "death_id", ["case_id"]).select("death_id", "case_id")
    known = t.case_lines.select("case_id").filter(F.col("case_id").isNotNull()).distinct()
    unknown = deaths.filter(F.col("case_id").isNotNull()).join(known, on="case_id", how="left_anti")
    missing = deaths.filter(F.col("case_id").isNull())
    return missing.select("death_id", "case_id", F.lit("no_case_id").alias("reason")).unionByName(
        unknown.select("death_id", "case_id", F.lit("unknown_case").alias("reason"))
    )


SERIES_SCHEMA = (
    "province string, date date, date_str string, num_days bigint, count bigint, cumsum bigint, count_per_MM double, cumsum_per_MM double"
)


class IncrementalProvinceSeries:
    """The province case series kept current file by file.

    A new file adds its daily counts to a kept table, ``counts``. The series of a province
    depends on all its days (running totals, first date), so provinces whose counts are
    no longer those of the kept ``series``, and no others, are written anew there. That
    comparison also finds what a run left undone when it was stopped.
    """

    def __init__(self, spark: SparkSession, root: str, pops: DataFrame):
        self.spark, self.pops = spark, pops
        self.counts = LoadTable(spark, f"{root}/counts", "province string, date date, count bigint, loaded_at timestamp")
        self.series = LoadTable(spark, f"{root}/series", SERIES_SCHEMA)

    def watermark(self) -> datetime.datetime | None:
        """The greatest ``loaded_at`` of all rows counted so far."""
        return self.counts.read().agg(F.max("loaded_at")).first()[0]

    def refresh(self, lines: DataFrame) -> set[str]:
        """Count the files of ``lines`` that aren't counted yet and bring the series up to
        date; returns the provinces written anew. Files that are gone, or were replaced,
        no longer count."""
        files = _files(lines)
        new = sorted(files - self.counts.loads())
        if new:
            rows = placed(lines.filter(_file().isin(new)).withColumn("load", _file()), CASE_DATE, keep=("loaded_at", "load"))
            counted = rows.groupBy("load", "province", "date").agg(F.count("*").alias("count"), F.max("loaded_at").alias("loaded_at"))
            self.counts.write(counted.repartition("load"))
        present = self.spark.createDataFrame([(file,) for file in sorted(files)], "load string")
        daily = self.counts.read().join(present, "load", "left_semi").groupBy("province", "date").agg(F.sum("count").alias("count"))
        daily = staged(self.spark, "province_daily_counts", daily)
        changed = staged(self.spark, "changed_provinces", self._digests(daily).exceptAll(self._digests(self.series.read())).select("province"))
        series = province_series_from_counts(daily.join(changed, "province", "left_semi"), self.pops).series
        # Hashes name the partitions, as any text can be the name of a province.
        self.series.write(series.withColumn("load", F.hex(F.xxhash64("province"))).repartition("load"))
        self.present = daily.select("province").distinct()
        return {row.province for row in changed.collect()}

    @staticmethod
    def _digests(counts: DataFrame) -> DataFrame:
        return counts.groupBy("province").agg(F.sum(F.xxhash64("date", "count").cast("decimal(38,0)")).alias("digest"))

    def read(self) -> DataFrame:
        """The series of all provinces that had rows at the last refresh."""
        return self.series.read().join(self.present, "province", "left_semi").select(*PROVINCE_SERIES_COLUMNS)


def load_boundaries(lines: DataFrame, n_loads: int) -> list[datetime.datetime]:
    """``n_loads - 1`` cut points in ``loaded_at`` splitting the rows into loads
    of about equal size (approximate quantiles; one small aggregate)."""
    if n_loads <= 1:
        return []
    probs = [i / n_loads for i in range(1, n_loads)]
    row = lines.agg(F.percentile_approx(F.unix_micros("loaded_at"), probs, 1000).alias("q")).first()
    cuts = sorted(set(row["q"] or []))
    return [datetime.datetime.fromtimestamp(c / 1e6, tz=datetime.timezone.utc) for c in cuts]


def incremental_series_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the case line list's files that came since the last run through the kept
    series, and return the series, which equals a full rebuild."""
    t = Tables(spark, base_dir)
    root = kept_dir(spark, "province_series", table_path(base_dir, "case_lines"))
    state = IncrementalProvinceSeries(spark, root, build_province_population(t.population_pages))
    state.refresh(t.case_lines)
    return state.read()
