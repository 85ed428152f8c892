"""Session helpers: the shared working folder and run identifiers."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
OUTPUT_DIR_CONF = "spark.tallyframe.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in
    ``spark.checkpoint.dir``.

    When the setting is absent on a local master (a laptop or a test), a fresh
    temporary folder is created and registered as the checkpoint folder. On a
    cluster the setting is required: a machine-local folder would not be seen
    by other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_CONF) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tallyframe-")
    sc.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession) -> str:
    """Root of published datasets: ``spark.tallyframe.output.dir`` when set,
    else a folder inside the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/tallyframe"


def new_run_id() -> str:
    """A sortable, unique identifier for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run of a job, inside the shared folder."""
    return f"{output_dir(spark)}/work/{purpose}/{new_run_id()}"


def kept_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder of a table that a job keeps from run to run for one ``source``."""
    return f"{output_dir(spark)}/kept/{purpose}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
