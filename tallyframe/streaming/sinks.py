"""Streaming sources and an idempotent sink for Structured Streaming.

A file stream source picks up staged loads as they land. ``foreachBatch`` writes
each micro-batch as a partition of a ``LoadTable``, named by the batch number.
The query's checkpoint records progress and aggregation state, so a stopped query
restarts where it left off; a micro-batch replayed after a failure replaces its
own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.latest import latest_per_key
from tallyframe.sources.store import LoadTable

#: Input bytes of a micro-batch. Large, as each one is a partition of its own.
BATCH_BYTES = 64 << 30


def table_stream(spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of the rows landing in ``folder`` as ``<table>*.parquet``, each a file or
    a folder of part files.

    The schema is taken from the files already staged (a table always has its
    first load before its stream starts)."""
    path = f"{folder.rstrip('/')}/{table}*.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def latest_batch(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a sink fed by an update-mode aggregate: each key's latest."""
    return latest_per_key(rows, keys, [F.col("load").cast("long")]).drop("load")


def maintain(spark: SparkSession, stream: DataFrame, root: str, mode: str = "append") -> DataFrame:
    """Run ``stream`` into the sink under ``root`` until all staged rows are processed;
    returns the sink's rows."""
    sink = LoadTable(spark, f"{root}/sink", stream.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch.withColumn("load", F.lit(str(batch_id))))

    run_available(stream.writeStream.outputMode(mode).foreachBatch(write), f"{root}/checkpoint")
    return sink.read()


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything staged so far, then stop (restartable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
