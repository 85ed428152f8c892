"""Continuous job over the arriving cumulative feed: the latest typed value
per health region, metric and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.latest import latest_per_key
from tallyframe.plans.feeds import FEED_KEY, typed_feed
from tallyframe.session import kept_dir
from tallyframe.streaming.sinks import maintain, table_stream

LATEST_COLUMNS = ["health_region", "metric", "date", "value", "revised", "loaded_at"]


def _latest_value(rows: DataFrame, keys: list[str]) -> DataFrame:
    order = [F.col("loaded_at"), F.col("value").isNotNull(), F.col("value"), F.col("revised")]
    return latest_per_key(rows, keys, order)


def maintain_feed_latest(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Add each micro-batch of typed feed rows to the sink under ``root``; returns the
    latest value of each region, metric and date."""
    typed = typed_feed(feed).filter(F.col("date").isNotNull()).select(*LATEST_COLUMNS)
    return _latest_value(maintain(spark, typed, root), FEED_KEY).select(*LATEST_COLUMNS)


def stream_feed_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest typed value per region, metric and day from the arriving feed."""
    root = kept_dir(spark, "stream_feed_latest", base_dir)
    return maintain_feed_latest(spark, table_stream(spark, base_dir, "cumulative_feed"), root)
