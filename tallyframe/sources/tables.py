"""Access to the staged tables of one data folder.

Each table is a Parquet dataset named ``<table>.parquet`` under a base
folder. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan for whatever the query uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Named, lazily read tables of a data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def case_lines(self) -> DataFrame:
        return self.read("case_lines")

    @cached_property
    def death_lines(self) -> DataFrame:
        return self.read("death_lines")

    @cached_property
    def cumulative_feed(self) -> DataFrame:
        return self.read("cumulative_feed")

    @cached_property
    def health_regions(self) -> DataFrame:
        return self.read("health_regions")

    @cached_property
    def world_confirmed(self) -> DataFrame:
        return self.read("world_confirmed")

    @cached_property
    def world_deaths(self) -> DataFrame:
        return self.read("world_deaths")

    @cached_property
    def world_recovered(self) -> DataFrame:
        return self.read("world_recovered")

    @cached_property
    def sheet_grid(self) -> DataFrame:
        return self.read("sheet_grid")

    @cached_property
    def population_pages(self) -> DataFrame:
        return self.read("population_pages")
