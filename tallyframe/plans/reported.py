"""Reports kept beside a result: rows set aside and entities without a population.

They are written to the ``reports`` store next to the published datasets, where the
latest copy of each can be read as ``<result>/<report>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tallyframe.session import new_run_id, output_dir, scratch_dir
from tallyframe.sources.store import DatasetStore


def report_store(spark: SparkSession) -> DatasetStore:
    return DatasetStore(spark, f"{output_dir(spark)}/reports")


def write_reports(spark: SparkSession, result: str, reports: dict[str, DataFrame]) -> None:
    """Write each report of ``result`` and make all of them current at once."""
    store, run_id = report_store(spark), new_run_id()
    names = {f"{result}/{report}": df for report, df in reports.items()}
    store.commit_all([(name, run_id, store.write(name, df, "parquet", run_id), "parquet", None) for name, df in names.items()])


def staged(spark: SparkSession, purpose: str, table: DataFrame) -> DataFrame:
    """``table`` written to a folder of this run and read back, so that what is built
    from it more than once is computed once."""
    path = scratch_dir(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def reported_series(
    spark: SparkSession, name: str, daily: DataFrame, build: Callable, set_aside: DataFrame | None = None
) -> DataFrame:
    """The series that ``build`` makes from its daily table. Its entities without a
    population are reported as ``unmatched``, unusable input rows as ``set_aside``.

    The daily table (entities x days) is written first, so the series and the report
    read the small table and the feed is scanned once.
    """
    result = build(staged(spark, name, daily))
    reports = {"unmatched": result.unmatched} | ({} if set_aside is None else {"set_aside": set_aside})
    write_reports(spark, name, reports)
    return result.series


def written(spark: SparkSession, name: str, table: DataFrame, counts: dict[str, Column] | None = None) -> DataFrame:
    """Write ``table`` as a dataset of its own and return it as read back. ``counts``
    are aggregates over it that are kept as its report ``counts``."""
    store, run_id = report_store(spark), new_run_id()
    path = store.write(name, table, "parquet", run_id)
    store.commit(name, run_id, path, "parquet", None)
    kept = store.read(name, table.schema)
    if counts:
        write_reports(spark, name, {"counts": kept.agg(*[value.alias(label) for label, value in counts.items()])})
    return kept
