"""Versioned outputs and tables that grow load by load.

Two small conventions, by which a job can stop at any point and be run again:

* ``DatasetStore`` writes each dataset of a run into a folder of its own and
  then appends a row to a manifest. The current copy of a dataset is the one
  named by its latest committed manifest row, so a failed write leaves the
  previous copy current, and a rerun never sees half-written output.
* ``LoadTable`` keeps the rows of each load in a partition of its own, which a
  repeated load replaces.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import new_run_id
from tallyframe.sources.files import read_staged_csv

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


class DatasetStore:
    """Datasets written once per run and made current by a manifest row."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def path_for(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def write(self, name: str, df: DataFrame, fmt: str, run_id: str, **options) -> str:
        """Write ``df`` into this run's own folder; returns the folder."""
        path = self.path_for(name, run_id)
        df.write.mode("errorifexists").format(fmt).options(**options).save(path)
        return path

    def commit(self, name: str, run_id: str, path: str, fmt: str, n_rows: int | None) -> None:
        """Make a written folder the current copy of ``name``."""
        self.commit_all([(name, run_id, path, fmt, n_rows)])

    def commit_all(self, written: Sequence[tuple[str, str, str, str, int | None]]) -> None:
        """Make several written folders current at once, each given as for ``commit``.
        One writer at a time."""
        if written:
            rows = [(*entry, _now()) for entry in written]
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def current(self) -> DataFrame:
        """One manifest row per dataset: its latest commit."""
        log = _read_log(self.spark, self.manifest_path, MANIFEST_SCHEMA)
        if log is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        latest = log.groupBy("dataset").agg(F.max_by(F.struct(*log.columns), F.struct("committed_at", "run_id")).alias("m"))
        return latest.select("m.*")

    def current_path(self, name: str) -> tuple[str, str] | None:
        rows = self.current().filter(F.col("dataset") == name).select("path", "format").collect()
        return (rows[0]["path"], rows[0]["format"]) if rows else None

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        found = self.current_path(name)
        if found is None:
            raise FileNotFoundError(f"dataset {name!r} has no committed copy under {self.root}")
        path, fmt = found
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return read_staged_csv(reader, path) if fmt == "csv" else reader.load(path)


class Outcome(NamedTuple):
    """What became of one item of a run; ``reason`` says why it failed."""

    name: str
    ok: bool
    n_rows: int | None = None
    reason: str | None = None


def attempt(name: str, work: Callable[[], int | None]) -> Outcome:
    """Do one item's work, which returns its rows; a failure becomes its outcome."""
    try:
        return Outcome(name, True, work())
    except Exception as error:
        return Outcome(name, False, None, f"{type(error).__name__}: {error}")


def record_outcomes(store: DatasetStore, run_id: str, outcomes: list[Outcome]) -> None:
    """Add a run's outcomes, with the reasons of failures, to the store's log of them."""
    rows = [(run_id, *outcome) for outcome in outcomes]
    schema = "run_id string, name string, ok boolean, n_rows bigint, reason string"
    store.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{store.root}/_outcomes")


#: Part files that one task may have open at once. By default Spark sorts a task's rows
#: by partition to write one file after the other, and spills them where they are many.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "32")


class LoadTable:
    """A Parquet table with one partition for each load: a staged file, say, or a
    micro-batch. A load that is written again replaces its own partition, so it counts
    once however often it is offered, and loads may come in any order. What the table
    holds for a key is chosen or summed when it is read."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame) -> None:
        """Write ``rows``, whose ``load`` names the partition of each."""
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        writer = rows.select(*columns, "load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load")
        conf, (name, value) = rows.sparkSession.conf, OPEN_FILES
        before = conf.get(name)
        conf.set(name, value)
        try:
            writer.parquet(self.path)
        finally:
            conf.set(name, before)

    def read(self) -> DataFrame:
        """All rows with their ``load``."""
        schema = T.StructType([*self.schema, T.StructField("load", T.StringType())])
        found = _read_log(self.spark, self.path, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def loads(self) -> set[str]:
        return {row[0] for row in self.read().select("load").distinct().collect()}
