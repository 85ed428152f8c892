"""Publishing: stage the feeds and write every series as JSON record datasets.

Every dataset of a run is written into its own folder and then made current
by a manifest row (``DatasetStore``), so a failed dataset leaves the previous
copy current and never stops the others. Population tables are built once
per run and checkpointed to the shared folder, then shared by every series.
Each line list is scanned once: a single aggregate at the finest grain
(raw province, day, band) feeds both its age series and its province series.
Likewise each wide feed and the recovery metric are reshaped once into a
small daily table that serves the dataset and the unmatched-entity report.
"""

from __future__ import annotations

import datetime
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.names import PROVINCE_ALIASES, canonical_name
from tallyframe.plans import feeds, line_lists, sheets, world
from tallyframe.plans.line_lists import CASE_DATE, DEATH_DATE, SeriesResult, placed
from tallyframe.plans.population import build_country_population, build_province_population, region_population
from tallyframe.session import new_run_id, output_dir, scratch_dir, shared_dir
from tallyframe.sources.files import CSV_OPTIONS, json_record_schema, json_records, json_writer_options
from tallyframe.sources.store import DatasetStore, Outcome, attempt, record_outcomes
from tallyframe.sources.tables import Tables

WORLD_DATASETS = ["world_cases_series", "world_deaths_series", "world_recovered_series"]
PROVINCE_DATASETS = [
    "province_cases_by_age",
    "province_deaths_by_age",
    "province_cases_series",
    "province_deaths_series",
    "recovered_series",
]
ALL_DATASETS = WORLD_DATASETS + PROVINCE_DATASETS[2:] + PROVINCE_DATASETS[:2]
#: Datasets written at a time; their small jobs leave most of a cluster idle one by one.
SIDE_BY_SIDE = 4
RESULT_SCHEMA = "dataset string, n_rows bigint"
STEP_SCHEMA = "step string, item string, ok boolean, n_rows bigint"


def _shared(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialise a small shared table once in the shared folder."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def series_order(df: DataFrame) -> list[str]:
    """Sort keys of a published series: its entity (first column), the date,
    and the age band when there is one (bands sort as text)."""
    return [df.columns[0], "date"] + (["age"] if "age" in df.columns else [])


def write_records(store: DatasetStore, name: str, df: DataFrame, run_id: str) -> tuple:
    """Write ``df`` as JSON records (dates as epoch ms, doubles to 10 places,
    NULLs kept), sorted by entity, date and band across its part files;
    returns its manifest entry. A series is bounded by
    entities x days (x bands), so the sort at the sink is a small one."""
    # Cached before the sort: the range sort samples its input in one job and
    # shuffles it in the next, and both then read the cache instead of
    # recomputing the series; the count reads it too.
    records = json_records(df).persist()
    try:
        path = store.write(name, records.orderBy(*series_order(df)), "json", run_id, **json_writer_options())
        return name, run_id, path, "json", records.count()
    finally:
        records.unpersist()


class Once:
    """A table that several datasets share: made for the first that asks, kept until released."""

    def __init__(self, make: Callable[[], DataFrame]):
        self._make, self._lock, self._made = make, threading.Lock(), None

    def __call__(self) -> DataFrame:
        with self._lock:
            if self._made is None:
                self._made = self._make()
            return self._made

    def release(self) -> None:
        if self._made is not None:
            self._made.unpersist()


def world_datasets(spark: SparkSession, t: Tables) -> tuple[dict[str, Callable[[], SeriesResult]], list[Once]]:
    """How to build each world series, and the tables kept meanwhile."""
    countries = Once(lambda: build_country_population(spark, t.population_pages))
    # The daily changes (countries x days) are kept for the run: the dataset
    # and the unmatched-entity report both start from them, so each wide feed
    # is read and reshaped once.
    changes = {feed: Once(lambda table=table: world.daily_changes(t.read(table)).persist()) for feed, table in world.FEEDS.items()}
    build = {world.SERIES_OF_FEED[feed]: lambda own=own: world.series_from_changes(own(), countries()) for feed, own in changes.items()}
    return build, list(changes.values())


def _line_list_counts(lines: DataFrame, date_col: str) -> DataFrame:
    """Placed rows counted per raw province, date and band: the one scan of a list."""
    return line_lists.banded_counts(placed(lines, date_col, aliases=None, keep=("age",))).persist()


def province_datasets(spark: SparkSession, t: Tables) -> tuple[dict[str, Callable[[], SeriesResult]], list[Once]]:
    """How to build each province and region series, and the tables kept meanwhile."""
    provinces = Once(lambda: _shared(build_province_population(t.population_pages), spark))
    cases = Once(lambda: _line_list_counts(t.case_lines, CASE_DATE))
    deaths = Once(lambda: _line_list_counts(t.death_lines, DEATH_DATE))
    increases = Once(lambda: feeds.metric_increases(t, "recovered").persist())

    def by_province(counts: DataFrame) -> SeriesResult:
        named = counts.withColumn("province", canonical_name("province", PROVINCE_ALIASES))
        daily = named.groupBy("province", "date").agg(F.sum("count").cast("long").alias("count"))
        return line_lists.province_series_from_counts(daily, provinces())

    build = {
        "province_cases_by_age": lambda: SeriesResult(line_lists.age_series_from_counts(cases()), None),
        "province_deaths_by_age": lambda: SeriesResult(line_lists.age_series_from_counts(deaths()), None),
        "province_cases_series": lambda: by_province(cases()),
        "province_deaths_series": lambda: by_province(deaths()),
        "recovered_series": lambda: feeds.series_from_increases(increases(), _shared(region_population(t.health_regions), spark)),
    }
    return build, [cases, deaths, increases]


SIDES = {"world": world_datasets, "provinces": province_datasets}


def _store(spark: SparkSession) -> DatasetStore:
    return DatasetStore(spark, f"{output_dir(spark)}/published")


def _write_series(store: DatasetStore, run_id: str, name: str, result: SeriesResult) -> list[tuple]:
    """Write a series, and the entities that lack a population, each as its own dataset;
    returns their manifest entries."""
    written = [write_records(store, name, result.series, run_id)]
    if result.unmatched is not None:
        missing = f"unmatched/{name}"
        written.append((missing, run_id, store.write(missing, result.unmatched, "parquet", run_id), "parquet", None))
    return written


def publish_series(spark: SparkSession, run_id: str, name: str, result: SeriesResult) -> int:
    """Write one series and its unmatched entities, make both current and return the rows."""
    store = _store(spark)
    entries = _write_series(store, run_id, name, result)
    store.commit_all(entries)
    return entries[0][-1]


def publish(spark: SparkSession, base_dir: str, sides: tuple[str, ...] = ("world", "provinces")) -> list[Outcome]:
    """Build and write the datasets of the given sides, a few side by side; one outcome
    per dataset. All that a dataset needs is made within its own attempt, so one that
    fails leaves its previous copy current and the others alone."""
    t, store, run_id = Tables(spark, base_dir), _store(spark), new_run_id()
    built = [SIDES[side](spark, t) for side in sides]
    datasets = {name: build for own, _ in built for name, build in own.items()}
    written: list[tuple] = []

    def write(name: str) -> int:
        entries = _write_series(store, run_id, name, datasets[name]())
        written.extend(entries)
        return entries[0][-1]

    try:
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            outcomes = list(pool.map(inheritable_thread_target(spark)(lambda name: attempt(name, lambda: write(name))), datasets))
    finally:
        for _, kept in built:
            for table in kept:
                table.release()
    store.commit_all(written)
    record_outcomes(store, run_id, outcomes)
    return outcomes


def _as_rows(spark: SparkSession, results, order: list[str]) -> DataFrame:
    rank = {name: i for i, name in enumerate(order)}
    rows = sorted(((r.name, r.n_rows) for r in results), key=lambda r: rank.get(r[0], len(rank)))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def publish_world(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three world series as datasets; rows written per dataset."""
    return _as_rows(spark, publish(spark, base_dir, ("world",)), WORLD_DATASETS)


def publish_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the five province and region series as datasets; rows written per dataset."""
    return _as_rows(spark, publish(spark, base_dir, ("provinces",)), PROVINCE_DATASETS)


def publish_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all eight published datasets; rows written per dataset."""
    return _as_rows(spark, publish(spark, base_dir), ALL_DATASETS)


def stage_world_feeds(spark: SparkSession, t: Tables, store: DatasetStore, run_id: str) -> list[Outcome]:
    """Copy each wide feed as CSV with a header (NULL as an empty field); a
    failing feed is reported and the others go on."""

    def stage(feed: str, table: str) -> int:
        df = t.read(table)
        path = store.write(f"world/{feed}", df, "csv", run_id, **CSV_OPTIONS)
        n = df.count()
        store.commit(f"world/{feed}", run_id, path, "csv", n)
        return n

    outcomes = [attempt(feed, lambda: stage(feed, table)) for feed, table in world.FEEDS.items()]
    record_outcomes(store, run_id, outcomes)
    return outcomes


def refresh_world_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the three wide world feeds as CSV copies; outcome per feed."""
    store = DatasetStore(spark, f"{output_dir(spark)}/staged")
    results = stage_world_feeds(spark, Tables(spark, base_dir), store, new_run_id())
    return spark.createDataFrame([r[:3] for r in results], "feed string, ok boolean, n_rows bigint")


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def scheduled_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled run: stage the sheets and world feeds, then publish every
    dataset. Each step's run time is logged; a failing item keeps its previous
    output current and does not stop the run."""
    t = Tables(spark, base_dir)
    run_id = new_run_id()
    staged = DatasetStore(spark, f"{output_dir(spark)}/staged")
    timings = []
    rows: list[tuple[str, str, bool, int | None]] = []

    def timed(step: str, fn):
        started = datetime.datetime.now(datetime.timezone.utc)
        t0 = time.monotonic()
        try:
            return fn()
        finally:
            timings.append((run_id, step, started, time.monotonic() - t0))

    def grid_sheets() -> list[Outcome]:
        return sheets.stage_sheets(spark, t.sheet_grid, staged, run_id)

    steps = {
        "sheets": grid_sheets,
        "world_feeds": lambda: stage_world_feeds(spark, t, staged, run_id),
        "publish": lambda: publish(spark, base_dir),
    }
    for step, fn in steps.items():
        # A step that can't even list its items is one failed item.
        outcomes: list[Outcome] = []
        whole = attempt("", lambda: outcomes.extend(timed(step, fn)))
        rows += [(step, r.name, r.ok, r.n_rows) for r in (outcomes if whole.ok else [whole])]
    log = spark.createDataFrame(timings, RUN_LOG_SCHEMA)
    path = staged.write("_runs", log, "parquet", run_id)
    staged.commit("_runs", run_id, path, "parquet", len(timings))
    return spark.createDataFrame(rows, STEP_SCHEMA)


def json_records_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the province case series as JSON records and return them as read back."""
    series = line_lists.province_cases_series(spark, base_dir)
    records = json_records(series)
    path = f"{scratch_dir(spark, 'json_records_export')}/province_cases_series"
    records.write.mode("errorifexists").options(**json_writer_options()).json(path)
    return spark.read.schema(json_record_schema(series)).json(path)
